"""Tests for suffix-array deduplication and maximal repeats, validated against brute force."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from flightmart.llm import jobs
from flightmart.llm.arrays import flatten_bytes
from flightmart.llm.claims import CHUNK_BYTES
from flightmart.llm.repeats import MAX_BIN_BYTES, find_maximal_repeats, remove_repeats
from flightmart.llm.suffix_array import enhanced_suffix_array, interval_tree
from tests.builders import settings
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def generate_overlapping_texts(seed, count):
    """Generate texts from overlapping fragments of a few sources, keyed by random document IDs."""
    rng = Random(seed)
    sources = [
        generate_prose(1),
        generate_prose(2, language="south"),
        "ab " * 60,
        "z" * 90,
    ]

    def sample_fragment():
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][: rng.randrange(150)]

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(6)))
        for _ in range(count)
    ]
    return dict(
        zip(rng.sample(range(-count, 2 * count), 2 * count), texts + texts[:10] * 3)
    )


def assert_matches_brute_force(spark, texts, width):
    expected = brute_force.remove_repeated_spans(texts, width)
    rows = remove_repeats(documents(spark, texts), width).collect()
    assert {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed))) for row in rows
    } == expected


@pytest.mark.parametrize("seed", range(60))
def test_left_diverse_intervals_match_maximal_repeats(seed):
    rng, width = Random(seed), 1 + seed % 10
    fragments = ["a", "b", "ab", "abaab", "bbbbbbbb", "abcabcabc"][: 2 + seed % 5]
    texts = {
        n: "".join(rng.choices(fragments, k=width + rng.randrange(8))) for n in range(4)
    }
    suffixes = enhanced_suffix_array(*flatten_bytes(pa.array(texts.values())), width)
    tree = interval_tree(suffixes, suffixes.passage)

    actual = {}
    positions = list(zip(suffixes.passage.tolist(), suffixes.start.tolist()))
    for node in tree.is_left_diverse.nonzero()[0][1:]:
        occurrences = positions[tree.low[node] : tree.high[node]]
        (doc_id, start), doc_ids = occurrences[0], {doc_id for doc_id, _ in occurrences}
        assert tree.first_doc[node] == min(doc_ids)
        if len(doc_ids) > 1:
            actual[texts[doc_id][start : start + tree.length[node]]] = set(occurrences)
    assert actual == brute_force.maximal_repeats(texts, width)


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (50, {}),
        (7, {CHUNK_BYTES.setting: 3000}),
        (50, {CHUNK_BYTES.setting: 3000, MAX_BIN_BYTES.setting: 2500}),
    ],
    ids=["one chunk", "short repeats", "crowded bins"],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, width, limits):
    with settings(spark, limits):
        assert_matches_brute_force(spark, generate_overlapping_texts(width, 60), width)


def test_passage_in_every_document_is_partitioned_by_window(spark):
    texts = {
        n: f"{n * 7919:08x}" * 3 + generate_prose(0)[:51] + f"{n * 104729:08x}" * 3
        for n in range(150)
    }
    with settings(spark, {MAX_BIN_BYTES.setting: 6000}):
        assert_matches_brute_force(spark, texts, 50)


def test_handles_edge_case_texts_and_match_boundaries(spark):
    shared = generate_prose(5)
    boundary_texts = [
        shared[:49],
        shared[:49],
        shared[:50],
        shared[:50],
        shared[100:130],
        shared[130:160],
    ]
    assert_matches_brute_force(
        spark, dict(enumerate([*EDGE_CASE_TEXTS * 2, *boundary_texts, shared])), 50
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_split_utf8_characters(
    spark,
):
    shared = generate_prose(1)
    unique = generate_prose(2)
    rows = [
        (None, shared),
        (1, shared + "é"),
        (1, shared + "é"),
        (2, shared + "è!"),
        (2, unique),
        (3, None),
    ]
    cleaned_df = remove_repeats(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        cleaned_df.select("doc_id", "kept_text", "n_removed", "source_ids", "start"),
        [(doc_id, text, 0, [], "x") for doc_id, text in rows if text != shared + "è!"]
        + [(2, "!", len(shared) + 1, [1], "x")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, {})).isEmpty()
    assert find_maximal_repeats(documents(spark, {})).isEmpty()


def collect_repeat_groups(spark, texts):
    groups = defaultdict(set)
    rows = find_maximal_repeats(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert len(set(rows)) == len(rows)
    for row in rows:
        repeat = texts[row.doc_id][row.start : row.start + row.length]
        groups[row.repeat_id, row.source_id, repeat].add((row.doc_id, row.start))
    assert all(
        source_id == min(occurrences)[0]
        for (_, source_id, _), occurrences in groups.items()
    )
    return sorted(
        (repeat, occurrences) for (_, _, repeat), occurrences in groups.items()
    )


def test_each_repeat_is_reported_once_in_full_with_all_occurrences(spark):
    shared = generate_prose(1, 30)
    internal_repeat = generate_prose(2, 20)
    texts = {
        1: f"<{shared}>",
        2: f"{shared}|{shared}",
        3: shared,
        4: shared,
        5: f"{internal_repeat}|{internal_repeat}",
    }
    # These fragments in earlier documents cause the full repeat's windows to be routed separately.
    texts |= {-1: shared[:60], 0: f"[{shared[100:170]}]"}
    assert collect_repeat_groups(spark, texts) == sorted(
        brute_force.maximal_repeats(texts, 50).items()
    )


def test_finds_repeats_covered_by_earlier_fragments_or_nested_in_duplicates(spark):
    shared = generate_prose(1, 40)
    internal_repeat = generate_prose(2, 12)
    texts = {
        n: shared[start : start + 90]
        for n, start in enumerate(range(0, len(shared), 30))
    }
    texts |= {
        20: f"<{shared}>",
        21: shared,
        22: f"[{internal_repeat}|{internal_repeat}]",
        23: f"[{internal_repeat}|{internal_repeat}]",
    }
    actual = collect_repeat_groups(spark, texts)
    assert {shared, internal_repeat} <= {repeat for repeat, _ in actual}
    assert actual == sorted(brute_force.maximal_repeats(texts, 50).items())


def test_finds_long_shared_prefixes_that_diverge_at_different_offsets(spark):
    shared = generate_prose(1, 700)
    ends = [60, 61, 91, 92, 93, 124, 1115, 1116, 1117, 3000]
    texts = {end: shared[:end] + "#" * (end % 2) for end in ends} | {9999: shared}
    expected = [
        (shared[:end], {(doc_id, 0) for doc_id in texts if doc_id >= end})
        for end in ends
    ]
    assert collect_repeat_groups(spark, texts) == expected


def test_large_repeat_is_reported_in_full_despite_misaligned_splits(spark):
    shared = " ".join(sha256(b"%d" % n).hexdigest() for n in range(9000))
    prefix = shared[:-1000:-1] + "|"
    texts = {1: f"<{shared}>", 2: prefix + shared, 3: shared[:400_000]}
    occurrences = {(1, 1), (2, len(prefix))}
    assert collect_repeat_groups(spark, texts) == [
        (texts[3], {*occurrences, (3, 0)}),
        (shared, occurrences),
    ]


def test_repeat_groups_deduplicate_rows_and_exclude_nulls(spark):
    rows = [
        (1, generate_prose(1)),
        (2, generate_prose(1)),
        (3, generate_prose(2)),
        (None, generate_prose(2)),
        (4, None),
    ] * 2
    repeats_df = find_maximal_repeats(documents(spark, rows)).drop("repeat_id")
    assert_rows(
        repeats_df, [(len(generate_prose(1)), 1, doc_id, 0) for doc_id in (1, 2)]
    )


@pytest.mark.parametrize(
    "bin_bytes", [MAX_BIN_BYTES.default, 600], ids=["one bin", "crowded bins"]
)
def test_repeat_groups_match_brute_force_on_overlapping_texts(spark, bin_bytes):
    texts = {
        n: text.encode("ascii", "ignore").decode()
        for n, text in generate_overlapping_texts(3, 15).items()
    }
    with settings(spark, {MAX_BIN_BYTES.setting: bin_bytes}):
        assert collect_repeat_groups(spark, texts) == sorted(
            brute_force.maximal_repeats(texts, 50).items()
        )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, (kept_bytes, removed_spans) in brute_force.remove_repeated_spans(
        sample_texts, 50
    ).items():
        size = len(sample_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(removed_spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(jobs.repeat_removal_report(spark, sample_dir), expected)


def test_handles_large_texts_of_one_repeated_character(spark):
    docs_df = documents(spark, {1: "a" * 3_000_000, 2: "<" + "a" * 4_000_000 + ">"})
    cleaned_df = remove_repeats(docs_df).selectExpr(
        "doc_id", "n_removed", "length(kept_text)"
    )
    assert_rows(cleaned_df, [(1, 0, 3_000_000), (2, 4_000_000, 2)])

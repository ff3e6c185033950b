"""Tests for compact windows and near-duplicate passage detection, validated against brute force."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import jobs
from flightmart.llm.arrays import flatten_bytes
from flightmart.llm.claims import CHUNK_BYTES
from flightmart.llm.compact_windows import (
    compact_windows,
    intersect_windows,
    build_shingles,
    sliding_jaccard,
)
from flightmart.llm.passages import (
    near_duplicate_passages,
    remove_near_duplicate_passages,
)
from tests.builders import settings
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.brute_force import max_window_similarity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def wrap_in_unique_words(seed, passage):
    """Return the passage as text, padded on both sides with words unique to this seed."""
    padding = [f"{word}{seed}" for word in words(seed, 20 + seed % 90)]
    return " ".join([*padding[15:], *passage, *padding[:15]])


def replace_words_at(passage, *positions):
    return [
        "changed" if position in positions else word
        for position, word in enumerate(passage)
    ]


@pytest.mark.parametrize("vocabulary", [1, 2, 8, 5000])
@pytest.mark.parametrize("width", [1, 6, 46])
def test_windows_cover_each_subsequence_once_with_consistent_minhash(width, vocabulary):
    rng = Random(0)
    tokens = [f"w{i}" for i in range(vocabulary)]
    sizes = 0, width - 1, width, 3000, width + 1, 300
    texts = [" ".join(rng.choices(tokens, k=size)) for size in sizes]
    shingles = build_shingles(*flatten_bytes(pa.array(texts)), words_per_shingle=1)
    bounds = zip(shingles.bounds, shingles.bounds[1:])
    expected_starts = [
        start for low, high in bounds for start in range(low, high - width + 1)
    ]
    for windows in compact_windows(shingles, width, functions=4):
        starts, ordered_pairs = [], set()
        for first, last, centre in zip(windows.first, windows.last, windows.centre):
            starts += range(first, last + 1)
            assert last <= centre < first + width
            other_hashes = set(shingles.hashes[first : last + width]) - {
                shingles.hashes[centre]
            }
            ordered_pairs |= {
                (shingles.hashes[centre], other_hash) for other_hash in other_hashes
            }
        assert starts == expected_starts
        assert not any(
            (other_hash, centre_hash) in ordered_pairs
            for centre_hash, other_hash in ordered_pairs
        )


def test_word_hashes_match_only_for_words_equal_ignoring_case():
    spellings = [
        "x" * size + suffix for size in range(20) for suffix in ("a", "b", "A", "é")
    ]
    shingles = build_shingles(
        *flatten_bytes(pa.array(["\t".join(spellings)])), words_per_shingle=1
    )
    distinct_words = {word.lower() for word in spellings}
    word_hashes = set(zip(map(str.lower, spellings), shingles.hashes))
    assert (
        len(word_hashes)
        == len({value for _, value in word_hashes})
        == len(distinct_words)
    )


def test_shingles_are_independent_of_position_in_large_batch():
    text, num_copies = " ".join(words(0, 300)), 400
    single = build_shingles(*flatten_bytes(pa.array([text])), words_per_shingle=5)
    data, offsets = flatten_bytes(pa.array([text, ""] * num_copies))
    batched = build_shingles(data, offsets, words_per_shingle=5)
    assert np.diff(batched.bounds).tolist() == [300, 0] * num_copies
    assert (batched.hashes.reshape(num_copies, -1)[:, :-4] == single.hashes[:-4]).all()
    assert (
        batched.starts.reshape(num_copies, -1) - offsets[:-1:2, None] == single.starts
    ).all()
    assert (
        batched.ends.reshape(num_copies, -1) - offsets[:-1:2, None] == single.ends
    ).all()


def test_window_is_centred_on_first_occurrence_of_repeated_shingle():
    text = " ".join(Random(0).choices("abcdef", k=2000))
    width = 20
    shingles = build_shingles(*flatten_bytes(pa.array([text])), words_per_shingle=2)
    windows, _ = intersect_windows(
        compact_windows(shingles, width, functions=2), shingles, width
    )
    for first, centre in zip(windows.first, windows.centre):
        assert first <= centre < first + width
        assert shingles.hashes[centre] not in shingles.hashes[first:centre]


def test_sliding_jaccard_matches_set_based_jaccard():
    left, right = np.random.default_rng(0).integers(0, 12, (2, 200)).astype(np.uint64)
    sets = [(set(left[n : n + 9]), set(right[n : n + 9])) for n in range(200)]
    assert sliding_jaccard(left, right, 9)[0].tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]


def test_deduplication_keeps_earliest_passage_regardless_of_chunk_size(spark):
    passage = words(0, 120)
    duplicates = {
        2: passage,
        3: [word.upper() for word in passage],
        4: replace_words_at(passage, 30, 90),
        5: passage[:60] + ["inserted"] + passage[60:],
        6: passage[20:70],
    }
    retained = {
        1: passage,
        7: passage[:40],
        8: replace_words_at(passage, *range(5, 120, 12)),
    }
    docs_df = documents(
        spark,
        {
            n: wrap_in_unique_words(n, tokens)
            for n, tokens in (duplicates | retained).items()
        },
    )
    cleaned_rows = collect_sorted_rows(
        remove_near_duplicate_passages(docs_df).select("doc_id", "kept_text")
    )
    expected_passages = retained | {n: [] for n in duplicates}
    assert {n: text.split() for n, text in cleaned_rows} == {
        n: wrap_in_unique_words(n, tokens).split()
        for n, tokens in expected_passages.items()
    }
    with settings(spark, {CHUNK_BYTES.setting: 2000}):
        assert_rows(
            remove_near_duplicate_passages(docs_df).select("doc_id", "kept_text"),
            cleaned_rows,
        )


def test_high_recall_at_similarity_threshold_without_false_positives(spark):
    texts = {}
    for n in range(200):
        passage = words(n, 50)
        texts[n] = wrap_in_unique_words(n, passage)
        texts[1000 + n] = wrap_in_unique_words(
            1000 + n, replace_words_at(passage, *[15, 35][: 1 + n % 2])
        )
    similar_ids = {
        n for n in range(200) if max_window_similarity(texts[1000 + n], texts[n]) >= 0.8
    }
    matches = near_duplicate_passages(documents(spark, texts)).collect()

    assert len({row.doc_id for row in matches}) >= 0.95 * len(similar_ids) > 0
    for row in matches:
        assert row.doc_id - 1000 == row.source_id in similar_ids
        assert row.similarity == pytest.approx(41 / 51)
        assert texts[row.source_id][row.source_start : row.source_end].split() == words(
            row[4], 50
        )


def test_passage_in_every_document_is_reported_once_per_duplicate(spark):
    texts = {n: wrap_in_unique_words(n, words(0, 60)) for n in range(300)}
    matches_df = near_duplicate_passages(documents(spark, texts)).select(
        "doc_id", "source_id"
    )
    assert_rows(matches_df, [(n, 0) for n in range(1, 300)])


def test_finds_source_despite_earlier_partial_matches(spark):
    texts = {}
    for case in range(40):
        passage = words(case, 50)
        for doc_id, part in enumerate(
            [passage[:44], passage[6:], passage, passage], 4 * case
        ):
            texts[doc_id] = wrap_in_unique_words(doc_id, part)
    matches = near_duplicate_passages(documents(spark, texts)).collect()
    assert sorted((row.doc_id, row.source_id) for row in matches) == [
        (4 * case + 3, 4 * case + 2) for case in range(40)
    ]
    for row in matches:
        passage = " ".join(words(row.doc_id // 4, 50))
        assert texts[row.doc_id][row.start : row.end] == passage
        assert texts[row.source_id][row.source_start : row.source_end] == passage


def test_finds_source_despite_earlier_partial_matches_at_document_boundaries(spark):
    texts = {}
    for case in range(60):
        passage = words(case, 50)
        padding = words(1000 + case, 30)
        parts = [padding + passage[:45], passage[5:] + padding, passage, passage]
        texts |= {doc_id: " ".join(part) for doc_id, part in enumerate(parts, 4 * case)}
    matches_df = near_duplicate_passages(documents(spark, texts)).select(
        "doc_id", "source_id", "end"
    )
    assert_rows(matches_df, [(n, n - 1, len(texts[n])) for n in texts if n % 4 == 3])


def test_handles_edge_case_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1)),
        (20, generate_prose(1)),
        (20, generate_prose(1)),
        (21, generate_prose(2)),
    ]
    duplicates = [(21, generate_prose(1)), (22, EDGE_CASE_TEXTS[-1].strip())]
    cleaned_df = remove_near_duplicate_passages(
        with_conflicting_columns(documents(spark, rows + duplicates))
    )
    assert_rows(cleaned_df.select("doc_id", "kept_text"), [*rows, (21, ""), (22, "")])


@pytest.mark.parametrize("texts", [{}, {1: " ", 2: "\n"}], ids=["no rows", "no words"])
def test_empty_or_blank_input_returns_no_matches(spark, texts):
    assert near_duplicate_passages(documents(spark, texts)).isEmpty()


def test_job_removes_duplicate_fifty_word_passages_with_varied_vocabulary(
    spark, sample_dir, sample_texts
):
    def extract_passages(text):
        tokens = text.split()
        windows = {tuple(tokens[n : n + 50]) for n in range(len(tokens) - 49)}
        return {window for window in windows if len(set(window)) > 10}

    seen_passages = set()
    for row in (
        jobs.texts_without_copied_passages(spark, sample_dir)
        .orderBy("doc_id")
        .collect()
    ):
        text = sample_texts[row.doc_id]
        assert not extract_passages(row.text) & seen_passages
        assert (
            len(text.encode()) == row.n_bytes == len(row.text.encode()) + row.n_removed
        )
        assert all(source_id < row.doc_id for source_id in row.source_ids)
        seen_passages |= extract_passages(text)

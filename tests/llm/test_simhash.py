"""Tests for SimHash fingerprints, pigeonhole blocking and grouping, validated against brute force."""

from random import Random

import pytest

from flightmart.llm import jobs
from flightmart.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from flightmart.sources.literals import create_literal_df
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def signed(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def expected_groups(texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = brute_force.find_connected_components(
        fingerprints, brute_force.find_pairs_within_distance(fingerprints, 2)
    )
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in texts]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 256), (2, 256), (2, 20), (3, 60)]
)
def test_blocking_matches_brute_force_pairs_despite_bucket_skew(
    spark, distance, bucket_rows
):
    rng = Random(distance)
    centre = rng.getrandbits(64)
    noisy_bits = [63, *rng.sample(range(63), 11)]
    cluster = {
        centre ^ sum(1 << n for n in rng.sample(noisy_bits, k % 5)) for k in range(500)
    }
    fingerprints = dict(
        enumerate(map(signed, cluster | {rng.getrandbits(64) for _ in range(50)}))
    )
    fingerprints_df = create_literal_df(
        spark, fingerprints.items(), "node long, fingerprint long"
    )
    expected = brute_force.find_pairs_within_distance(fingerprints, distance)
    assert_rows(
        find_near_duplicate_pairs(fingerprints_df, distance, bucket_rows), expected
    )


def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    original_words = words(1, 1500)
    new_words = words(2, 60)
    edited_texts = [
        " ".join(new_words[:num_edits] + original_words[num_edits:])
        for num_edits in range(0, 60, 2)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "two words", *edited_texts], start=-5))
    expected = expected_groups(texts)
    fingerprints = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any(
        (fingerprint ^ fingerprints[component_id]).bit_count() > 2
        for _, fingerprint, component_id in expected
    )

    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    assert_rows(
        groups_df,
        [
            (doc_id, signed(fingerprint), component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_prose(1)),
        (1, generate_prose(1).upper()),
        (2, generate_prose(2)),
        (2, generate_prose(2)),
        (None, generate_prose(3)),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (5, None), (6, "")]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(1, "x"), (2, "x"), (5, "x"), (None, "x")],
    )


def test_rows_sharing_an_id_are_kept_or_dropped_together_and_null_ids_are_kept(spark):
    retained_rows = [
        (1, generate_prose(1)),
        (2, generate_prose(2)),
        (2, generate_prose(3)),
        (None, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    dropped_rows = [
        (2, generate_prose(3)),
        (4, generate_prose(1)),
        (4, generate_prose(4)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, retained_rows + dropped_rows)
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), retained_rows)


def test_text_is_not_shuffled_when_few_ids_are_dropped(spark, sample_dir, capsys):
    drop_near_duplicates(jobs.read_table(spark, sample_dir, "documents")).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, {})).isEmpty()
    assert near_duplicate_groups(documents(spark, {})).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(sample_texts)
    ]
    assert_rows(jobs.simhash_components(spark, sample_dir), expected)

"""Tests for splitting documents into pieces and packing them by minimum bin slack."""

import itertools
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm import jobs
from flightmart.llm.packing import (
    split_into_pieces,
    minimum_slack_plan,
    pack,
    assemble_sequences,
)
from flightmart.sources.literals import create_literal_df
from tests.builders import settings
from tests.comparison import assert_rows
from tests.llm.brute_force import count_best_fit_decreasing_bins
from tests.llm.samples import with_conflicting_columns


def serialize_token_ids(*token_ids):
    return np.array(token_ids, "<u4").tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that no sequence has gaps or exceeds capacity, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_plan_finds_exact_fits_that_best_fit_misses():
    lengths = [5, 4, 4, 3, 2, 2] * 1000
    assert (
        sum(pattern.repeats for pattern in minimum_slack_plan(Counter(lengths), 10))
        == 2000
    )
    assert count_best_fit_decreasing_bins(lengths[:6], 10) == 3


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_each_piece_once_and_no_piece_fits_an_earlier_bin(seed):
    counts = Counter(Random(seed).choices(range(1, 41), k=60))
    plan = minimum_slack_plan(counts, 40)
    bins = [
        list(Counter(pattern.pieces).elements())
        for pattern in plan
        for _ in range(pattern.repeats)
    ]
    assert Counter(itertools.chain(*bins)) == counts
    for bin_index, lengths in enumerate(bins):
        assert (
            0 <= 40 - sum(lengths) < min(itertools.chain([41], *bins[bin_index + 1 :]))
        )


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**9 + length**3 for length in range(1, 65)}
    assert len(minimum_slack_plan(counts, 64)) < 64 * 6


def test_only_long_documents_are_split_and_only_first_pieces_are_short(spark):
    rows = [
        (1, None),
        (2, b""),
        (3, serialize_token_ids(1, 2, 3)),
        (None, serialize_token_ids(1, 2, 3, 4, 5)),
    ]
    encoded_df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, ids binary")
    )
    assert_rows(
        split_into_pieces(encoded_df, capacity=4, end_id=9),
        [
            (1, 0, 0, 1, serialize_token_ids(9)),
            (2, 0, 0, 1, serialize_token_ids(9)),
            (3, 0, 0, 4, serialize_token_ids(1, 2, 3, 9)),
            (None, 0, 0, 2, serialize_token_ids(1, 2)),
            (None, 1, 2, 4, serialize_token_ids(3, 4, 5, 9)),
        ],
    )


def test_duplicate_pieces_get_distinct_positions_and_invalid_lengths_are_unassigned(
    spark,
):
    rows = [(1, 3)] * 5 + [(None, 1), (2, None), (3, 0), (4, 8)]
    pieces_df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, length long")
    )
    packed_rows = pack(
        pieces_df.withColumn("tags", F.create_map(F.lit("a"), F.lit(1))), 7
    ).collect()
    assert Counter((row.doc_id, row.length) for row in packed_rows) == Counter(rows)
    assert {row.doc_id for row in packed_rows if row.sequence_id is None} == {2, 3, 4}
    assert (
        validate_and_count_sequences(
            [row for row in packed_rows if row.sequence_id is not None], 7
        )
        == 3
    )
    assert {row.rank for row in packed_rows} == {"x"}
    assert pack(pieces_df.limit(0), 7).isEmpty()


def test_skewed_piece_length_is_distributed_across_partitions(spark):
    pieces_df = spark.range(8000).selectExpr(
        "id", "if(id % 10 = 0, 1 + id % 7, 8) AS length"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        packed_rows = (
            pack(pieces_df, 8).withColumn("task", F.spark_partition_id()).collect()
        )
    assert validate_and_count_sequences(packed_rows, 8) == -(
        -sum(row.length for row in packed_rows) // 8
    )
    assert max(Counter(row.task for row in packed_rows).values()) < 8000 / 3


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    rows = [(1, serialize_token_ids(5)), (2, serialize_token_ids(6, 7))]
    encoded_df = create_literal_df(spark, rows, "doc_id long, ids binary")
    sequences_df = assemble_sequences(
        pack(split_into_pieces(encoded_df, 8, end_id=0), 8)
    )
    assert_rows(sequences_df, [(0, serialize_token_ids(6, 7, 0, 5, 0), [2, 1], [0, 3])])


def test_packing_job_on_sample_data(spark, sample_dir, sample_texts, tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        bounds = [0, *reversed(range(len(token_ids), 0, -1024))]
        for piece_index, (start, end) in enumerate(itertools.pairwise(bounds)):
            checksum = zlib.crc32(serialize_token_ids(*token_ids[start:end]))
            expected.append((doc_id, piece_index, start, end - start, checksum))

    rows = jobs.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert validate_and_count_sequences(rows, 1024) <= count_best_fit_decreasing_bins(
        [row[3] for row in rows], 1024
    )

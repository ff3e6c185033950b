"""Tests for deduplicating and chunking the input texts of the substring searches."""

from types import SimpleNamespace

import numpy as np

from flightmart.llm.claims import CHUNK_BYTES, distinct_texts, map_with_first_claims
from tests.builders import settings
from tests.comparison import assert_rows
from tests.llm.samples import documents, generate_prose, with_conflicting_columns


def test_distinct_texts_drops_duplicates_nulls_and_empty_texts(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, ""),
        (4, None),
        (None, "c"),
        (None, "c"),
    ]
    texts_df = distinct_texts(with_conflicting_columns(documents(spark, rows)))
    assert_rows(texts_df.select("doc_id", "text"), [(1, b"a"), (1, b"b"), (2, b"a")])


def test_heavily_duplicated_row_does_not_skew_chunk_sizes(spark):
    def assign_constant_key(chunk):
        indices = np.arange(len(chunk.doc_ids))
        return SimpleNamespace(
            key=np.zeros(len(indices), np.uint64), text=indices, place=0 * indices
        )

    def with_chunk_size(chunk, items, first_claims):
        return [
            chunk.doc_ids,
            first_claims.doc_id,
            np.full(len(chunk.doc_ids), len(chunk.data)),
        ]

    rows = [(n, generate_prose(n)) for n in range(5, 45)] + [
        (7, generate_prose(7))
    ] * 500
    with settings(spark, {CHUNK_BYTES.setting: 5000}):
        df = distinct_texts(documents(spark, rows))
        schema = "doc_id long, first long, size long"
        results = map_with_first_claims(
            df, assign_constant_key, with_chunk_size, schema
        ).collect()
    assert sorted((row.doc_id, row.first) for row in results) == [
        (n, 5) for n in range(5, 45)
    ]
    assert max(row.size for row in results) < 15_000

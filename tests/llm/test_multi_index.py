"""Tests for the inverted multi-index, validated against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import jobs, multi_index
from flightmart.llm.multi_index import Grid, build_index
from flightmart.sources.literals import create_literal_df
from tests.builders import get_physical_plan
from tests.comparison import assert_rows
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.samples import with_conflicting_columns


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def find_exact_neighbours(vectors, query_ids, k):
    return [
        (query_id, rank, vec_id, score)
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(
            find_nearest_neighbours(vectors, query_id, k), start=1
        )
    ]


def compute_recall(result_df, ground_truth):
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    hits = [
        scores.get((query_id, vec_id)) == pytest.approx(score)
        for query_id, _, vec_id, score in ground_truth
    ]
    return sum(hits) / len(hits)


def test_nearest_cells_yields_all_cells_in_distance_order():
    sample_normal = np.random.default_rng(0).standard_normal
    grid = Grid(sample_normal((7, 3)), sample_normal((5, 2)))
    query = sample_normal(5)
    distances = [
        math.dist(query, [*front, *back]) for front in grid.front for back in grid.back
    ]
    assert list(grid.nearest_cells(query)) == np.argsort(distances).tolist()


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 8))[rng.integers(0, 30, 3000)]
    vectors = dict(enumerate((points + rng.normal(0, 0.1, points.shape)).tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, sample_rows=1000, block_rows=200)
    num_candidates = index.candidates_for_recall(10)

    assert index.cell_sizes.sum() == 3000
    assert num_candidates < 300
    result_df = index.search(
        embeddings_df.where("vec_id % 100 = 0"), 10, num_candidates
    )
    assert (
        compute_recall(
            result_df, find_exact_neighbours(vectors, range(0, 3000, 100), 10)
        )
        >= 0.9
    )


def test_skewed_cell_is_split_into_blocks_and_ties_break_by_smallest_id(spark):
    vectors = {
        n: [1.0, 1.0, 1.0] if n % 3 else [n + 2.0, 0.0, -1.0] for n in range(600)
    }
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, block_rows=50)
    assert index.blocks.agg(F.max(F.size("entries"))).first()[0] < 100
    result_df = index.search(
        embeddings_df.where("vec_id IN (2, 599)"), 10, candidates=1
    ).drop("cell")
    assert_rows(result_df, find_exact_neighbours(vectors, [2, 599], 10))


def test_query_batches_search_all_shards_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "_QUERIES_PER_BATCH", 1)
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(400, 4)).tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    result_df = build_index(embeddings_df, block_rows=20).search(
        embeddings_df.where("vec_id < 20"), 10, candidates=400
    )
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_rows(result_df.drop("cell"), find_exact_neighbours(vectors, range(20), 10))


def test_close_vectors_far_from_the_origin_are_ranked_exactly(spark):
    vectors = dict(
        enumerate((1e9 + np.random.default_rng(0).integers(0, 9, (300, 1))).tolist())
    )
    embeddings_df = embeddings(spark, vectors.items())
    result_df = (
        build_index(embeddings_df)
        .search(embeddings_df.where("vec_id < 5"), 10, candidates=300)
        .drop("cell")
    )
    assert_rows(result_df, find_exact_neighbours(vectors, range(5), 10))


def test_handles_invalid_rows_duplicates_and_conflicting_columns(spark):
    vectors = {1: [1.0], 2: [-2.0], 3: [4.0]}
    invalid_vectors = [None, [], [0.0], [None], [math.nan], [-math.inf], [1.0, 2.0]]
    rows = [
        *vectors.items(),
        (1, [1.0]),
        (None, [3.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = with_conflicting_columns(embeddings(spark, rows))
    result_df = (
        build_index(embeddings_df).search(embeddings_df, 10, candidates=1).drop("cell")
    )
    assert_rows(result_df, find_exact_neighbours(vectors, vectors, 10))


def test_empty_index_returns_no_results(spark):
    index = build_index(embeddings(spark, []))
    query_df = embeddings(spark, [(1, [1.0])])
    assert index.search(query_df, 3, index.candidates_for_recall(3)).isEmpty()


def test_job_meets_recall_target_on_sample_data(spark, sample_dir):
    embeddings_df = jobs.read_table(spark, sample_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    ground_truth = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert (
        compute_recall(jobs.nearest_embeddings(spark, sample_dir), ground_truth) >= 0.9
    )

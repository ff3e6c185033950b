"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised separately, and the pair of centroids identifies its cell. A
query uses a heap to probe cells in order of summed distance until it has enough candidates, which
are then reranked by exact distance.

Consecutive cells are packed into blocks of bounded size, and large cells span several blocks. A
unit of work pairs one shard (a few consecutive blocks) with one hash bucket (`lane`) of its queries.
Probes grow with queries times shards, so they are always shuffled rather than broadcast.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.arrays import flatten_bytes, sizes_to_offsets
from flightmart.llm.tasks import (
    arrow_schema,
    to_record_batch,
    hash_sample,
    materialise_and_clean_shuffle,
    with_computed_columns,
)

# Caps the cell size table, which is broadcast to every executor, at about a million entries.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 16
_QUERIES_PER_BATCH = 256
_KMEANS_ITERATIONS = 12

# Limit the size of a unit of work and of the distance matrix it holds in memory.
_BLOCKS_PER_SHARD = 8
_BATCHES_PER_PARTITION = 16
_QUERY_BATCH_SIZE = 128

# Conservative bound on matrix product rounding error, relative to the vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-9

_PROBES_SCHEMA = (
    "shard long, query_id long, query array<double>, first_cell int, cells binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Grid:
    """Centroids for both vector halves. Each centroid pair is a cell, in row-major order."""

    front: np.ndarray
    back: np.ndarray

    @property
    def dimension(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each vector half to that half's centroids."""
        front, back = np.split(vectors, [self.front.shape[1]], axis=-1)
        return _squared_distances(front, self.front), _squared_distances(
            back, self.back
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = self.distances(vectors)
        return front.argmin(axis=1) * len(self.back) + back.argmin(axis=1)

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the frontier."""
        front, back = (
            sorted(zip(d.tolist(), range(len(d)))) for d in self.distances(query)
        )
        heap = [(front[0][0] + back[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield front[row][1] * len(back) + back[column][1]
            if column == 0 and row + 1 < len(front):
                heapq.heappush(heap, (front[row + 1][0] + back[0][0], row + 1, 0))
            if column + 1 < len(back):
                heapq.heappush(
                    heap, (front[row][0] + back[column + 1][0], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors, stored in `blocks`. Cell c holds `cell_sizes[c]` vectors."""

    grid: Grid
    cell_sizes: np.ndarray
    block_rows: int
    blocks: DataFrame

    def search(self, queries: DataFrame, k: int, candidates: int) -> DataFrame:
        """Return the top `k` neighbours per query: `query_id`, `rank`, `vec_id`, `score`, `cell`.

        `queries` must have `vec_id` and `embedding`. Whole cells are probed until they cover
        `candidates` entries, and always enough to return `k` if that many exist. `score` is the
        double-precision Euclidean distance, with ties broken by the smaller `vec_id`. A query never
        matches its own id. Queries that `build_index` would reject return no rows, and duplicate
        queries count once.
        """
        valid_queries = (
            _filter_valid_vectors(queries)
            .where(F.size("vector") == self.grid.dimension)
            .distinct()
        )
        valid_queries = materialise_and_clean_shuffle(valid_queries, "queries")
        num_batches = max(1, math.ceil(valid_queries.count() / _QUERIES_PER_BATCH))
        probes = self._visits(
            valid_queries.repartition(num_batches, "vec_id"), max(candidates, k + 1)
        )
        hits = self._hits(probes, math.ceil(num_batches / _BATCHES_PER_PARTITION), k)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score", "cell")
        return ranked.where(F.col("rank") <= k)

    def candidates_for_recall(
        self, k: int, recall: float = 0.98, num_queries: int = 100
    ) -> int:
        """Estimate how many `candidates` a search needs to reach the target `recall` at `k`.

        Runs an exhaustive search for up to `num_queries` sampled entries, then counts how many
        entries are scanned before each true neighbour's cell is reached.
        """
        num_entries = int(self.cell_sizes.sum())
        entries = self.blocks.select(F.inline("entries")).withColumnRenamed(
            "vector", "embedding"
        )
        queries = materialise_and_clean_shuffle(
            hash_sample(entries, F.col("vec_id"), num_queries, num_entries), "trials"
        )
        ground_truth = (
            self.search(queries, k, num_entries)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
        )
        true_cells = dict(ground_truth.collect())
        scan_counts = []
        for query in queries.collect():
            distances = np.add.outer(
                *self.grid.distances(np.array(query.embedding))
            ).ravel()
            for cell in true_cells.get(query.vec_id, []):
                scan_counts.append(
                    self.cell_sizes[distances <= distances[cell]].sum()
                    - self.cell_sizes[cell]
                )
        return 1 + int(np.quantile(scan_counts or [0], recall, method="higher"))

    def _shard_cells(self) -> list[slice]:
        """Return the range of cells that each shard may overlap."""
        offsets = sizes_to_offsets(self.cell_sizes)
        shard_rows = _BLOCKS_PER_SHARD * self.block_rows
        shard_starts = np.arange(0, offsets[-1], shard_rows)
        start_cells = np.searchsorted(offsets, shard_starts, "right") - 1
        end_cells = np.searchsorted(offsets[:-1], shard_starts + shard_rows)
        return list(map(slice, start_cells.tolist(), end_cells.tolist()))

    def _visits(self, queries: DataFrame, candidates: int) -> DataFrame:
        """Return one row per query and probed shard, with a bitmap of the cells to probe in it."""
        sc = queries.sparkSession.sparkContext
        schema = arrow_schema(_PROBES_SCHEMA)
        broadcast_metadata = sc.broadcast(
            (self.grid, self.cell_sizes, self._shard_cells())
        )

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            grid, cell_sizes, shards = broadcast_metadata.value
            for query in (row for batch in batches for row in batch.to_pylist()):
                is_probed = np.zeros(len(cell_sizes), bool)
                is_probed[
                    _select_probe_cells(
                        grid, cell_sizes, np.array(query["vector"]), candidates
                    )
                ] = True
                probes = [
                    (
                        shard,
                        *query.values(),
                        cells.start,
                        np.packbits(is_probed[cells]).tobytes(),
                    )
                    for shard, cells in enumerate(shards)
                    if is_probed[cells].any()
                ]
                if probes:
                    yield to_record_batch(list(zip(*probes)), schema)

        return queries.mapInArrow(generate_probes, _PROBES_SCHEMA)

    def _hits(self, probes: DataFrame, num_buckets: int, k: int) -> DataFrame:
        """Return the `k` nearest entries per probe. Shards are replicated to every query bucket."""
        group_keys = ["shard", "lane"]
        probes = probes.withColumn(
            "lane", F.pmod(F.xxhash64("query_id"), num_buckets).cast("int")
        )
        shards = self.blocks.selectExpr(
            f"block div {_BLOCKS_PER_SHARD} AS shard",
            f"explode(sequence(0, {num_buckets - 1})) AS lane",
            "entries",
        )
        # Over-partition so that few groups hash to the same task.
        num_partitions = 4 * num_buckets * max(1, len(self._shard_cells()))
        grouped_probes, grouped_shards = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in (probes, shards)
        )
        return grouped_probes.cogroup(grouped_shards).applyInArrow(
            lambda shard_probes, blocks: _rerank(shard_probes, blocks, k), _HITS_SCHEMA
        )


def build_index(
    vectors: DataFrame, sample_rows: int = 16_384, block_rows: int = 2048
) -> MultiIndex:
    """Index every valid `embedding` in `vectors` by its `vec_id`.

    Centroids are fitted on up to `sample_rows` vectors, and their number grows with the table size.
    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Duplicate rows count once and
    other columns are ignored. Searching an empty index returns no rows.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimension)

    sample_table = (
        hash_sample(valid_df, F.col("vec_id"), sample_rows, num_vectors)
        .toArrow()
        .sort_by("vec_id")
    )
    sample = _to_matrix(sample_table["vector"].combine_chunks(), dimension)
    num_centroids = min(
        MAX_CENTROIDS, math.ceil(math.sqrt(num_vectors / _ENTRIES_PER_CELL))
    )
    grid = Grid(
        *(_k_means(half, num_centroids) for half in np.array_split(sample, 2, axis=1))
    )

    quantised = with_computed_columns(
        valid_df,
        F.col("vector"),
        lambda batch: [grid.cells(_to_matrix(batch, dimension))],
        "cell int",
    )
    entries = materialise_and_clean_shuffle(quantised.distinct(), "entries")
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(grid.front) * len(grid.back), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    layout = {
        "cell": np.arange(len(cell_sizes)),
        "first": sizes_to_offsets(cell_sizes)[:-1],
        "size": cell_sizes,
    }
    layout_df = vectors.sparkSession.createDataFrame(pa.table(layout))
    entries_with_layout = entries.join(F.broadcast(layout_df), "cell")
    block_id = F.floor(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "size")) / block_rows
    )
    blocks = entries_with_layout.groupBy(block_id.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("cell", "vec_id", "vector"))).alias(
            "entries"
        )
    )
    return MultiIndex(
        grid, cell_sizes, block_rows, materialise_and_clean_shuffle(blocks, "blocks")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the condition null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _select_probe_cells(
    grid: Grid, cell_sizes: np.ndarray, query: np.ndarray, min_entries: int
) -> np.ndarray:
    """Return the nearest cells that together hold at least `min_entries`, sorted by cell id."""
    if min_entries >= cell_sizes.sum():
        return np.flatnonzero(cell_sizes)
    cells = []
    for cell in filter(cell_sizes.item, grid.nearest_cells(query)):
        cells.append(cell)
        min_entries -= cell_sizes.item(cell)
        if min_entries <= 0:
            break
    return np.sort(cells)


def _rerank(probes: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    """Return the exact `k` nearest entries in each probe's cells, within one shard's `blocks`."""
    if not len(probes) or not len(blocks):
        return pa.table({})
    cell, vec_id, vector = blocks["entries"].combine_chunks().flatten().flatten()
    cell, vec_id, query_id = (
        column.to_numpy() for column in (cell, vec_id, probes["query_id"])
    )
    query = probes["query"].combine_chunks()
    vectors, queries = (
        _to_matrix(column, len(vector[0])) for column in (vector, query)
    )
    cell_bitmaps = flatten_bytes(probes["cells"])[0].reshape(len(probes), -1)
    bit_index = cell - probes["first_cell"][0].as_py()
    hit_rows, scores = [], []
    for batch_start in range(0, len(probes), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        is_probed = (
            np.unpackbits(cell_bitmaps[batch], axis=1)
            .view(bool)
            .take(bit_index, axis=1)
        )
        points = queries[batch]
        is_candidate = is_probed & (query_id[batch, None] != vec_id)
        for point, is_shortlisted in zip(
            points, _shortlist_candidates(points, vectors, is_candidate, k)
        ):
            rows = np.flatnonzero(is_shortlisted)
            distance = np.sqrt(np.square(vectors[rows] - point).sum(axis=1))
            nearest = np.lexsort((vec_id[rows], distance))[:k]
            hit_rows.append(rows[nearest])
            scores.append(distance[nearest])
    hit_query_ids = np.repeat(query_id, list(map(len, hit_rows)))
    rows = np.concatenate(hit_rows)
    columns = [hit_query_ids, vec_id[rows], cell[rows], np.concatenate(scores)]
    return pa.table(columns, names=["query_id", "vec_id", "cell", "score"])


def _shortlist_candidates(
    queries: np.ndarray, vectors: np.ndarray, is_candidate: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the candidates that may be in each query's top `k`, using one matrix product."""
    if len(vectors) <= k:
        return is_candidate
    approx_distances = np.where(
        is_candidate, _squared_distances(queries, vectors), np.inf
    )
    squared_norms = (
        np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    threshold = (
        np.partition(approx_distances, k - 1, axis=1)[:, k - 1]
        + _ROUNDING_TOLERANCE * squared_norms
    )
    # Overflow produces NaN, which compares false and so prunes nothing.
    return is_candidate & ~(
        approx_distances > threshold[:, None] + np.finfo(float).tiny
    )


def _k_means(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, seeded from distinct points. Empty input gives the origin."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :max_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(points).sum(axis=-1, keepdims=True)
    return squared_norms - 2 * points @ centroids.T + np.square(centroids).sum(axis=1)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)

"""Graph algorithms as iterative joins over an edge table with the columns `src` and `dst`.

The edges are materialized once, so Spark plans the joins with accurate size statistics. The state,
one row per node, is checkpointed every few iterations to truncate lineage and survive executor
loss. Every node gets a self-loop, so an iteration reads the previous state only once.
`groups` names columns that split the edges into independent graphs, all processed together.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.dedup import first_per_key
from flightmart.operators.joins import join_per_key
from flightmart.operators.sizing import broadcast_if_small
from flightmart.workspace import checkpoint_eagerly, stage_as_parquet


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each `node`'s PageRank `score` using edge `weight`, within a relative `tolerance`.

    Solves x = 1 + damping * (x propagated along the edges) and normalizes x to sum to 1, which is
    equivalent to uniform teleportation from dangling nodes. If an iteration changes no x by more
    than e, then every x is within a factor 1 +- e of its limit.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    graph = _with_self_loops(
        edges.join(out_weights, "src").select("src", "dst", share), ()
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        return _propagate(
            graph, scores, (), "score", "1 + coalesce(sum(share * score), 0)", steps=12
        )

    # This value starts every closed subgraph at its final total, which speeds up convergence.
    initial_state = _nodes(graph, ()).withColumn("score", F.lit(1 / (1 - damping)))
    has_changed = F.abs(F.col("score") - F.col("before")) > tolerance / (2 + tolerance)
    scores = _iterate_until_converged(
        update_scores(initial_state), update_scores, has_changed
    )
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))


def hop_counts(
    edges: DataFrame, sources: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum `hops` to each `node` from any node in `sources`; null if unreachable."""
    graph = _with_self_loops(edges.select(*groups, "src", "dst"), groups)

    def update_hops(distances: DataFrame) -> DataFrame:
        return _propagate(
            graph, distances, groups, "hops", "min(hops + if(is_loop, 0, 1))", steps=6
        )

    source_hops = sources.select(*groups, "node", F.lit(0).alias("hops"))
    initial_state = _nodes(graph, groups).join(source_hops, [*groups, "node"], "left")
    has_changed = ~F.col("hops").eqNullSafe(F.col("before"))
    return _iterate_until_converged(
        update_hops(initial_state), update_hops, has_changed
    ).drop("before")


def connected_components(edges: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Label each `node` with its weakly connected `component`, identified by its smallest node.

    Uses minimum-label propagation. Every few iterations each node also gets a shortcut edge to
    its current label, which multiplies the distance covered per iteration on long chains.
    """
    graph = _with_self_loops(_to_undirected(edges, groups).distinct(), groups)

    def propagate_labels(current_edges: DataFrame, labels: DataFrame) -> DataFrame:
        return _propagate(
            current_edges, labels, groups, "component", "min(component)", steps=6
        )

    def update_labels(labels: DataFrame) -> DataFrame:
        shortcuts = labels.selectExpr(*groups, "node AS src", "component AS dst")
        augmented_edges = graph.unionByName(
            _to_undirected(shortcuts, groups), allowMissingColumns=True
        )
        return propagate_labels(stage_as_parquet(augmented_edges, "edges"), labels)

    initial_state = _nodes(graph, groups).withColumn("component", F.col("node"))
    has_changed = F.col("component") != F.col("before")
    return _iterate_until_converged(
        propagate_labels(graph, initial_state), update_labels, has_changed
    ).drop("before")


def earliest_arrivals(
    edges: DataFrame, source: str | None, transfer: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the earliest `arrival` and its minimum `hops` per `node` reachable from `source`.

    Each edge has `leaves` and `arrives` times, and `transfer` is the minimum connection time.
    Iteration k expands only the nodes whose arrival improved in iteration k - 1, so an arrival is
    first found with its minimum hops. `edges` is scanned every iteration and should be materialized.
    """
    edges = edges.where(F.col("dst") != source)
    node_keys = [*groups, "node"]

    def aggregate_arrivals(traversed_edges: DataFrame, hops: int) -> DataFrame:
        return traversed_edges.groupBy(*groups, F.col("dst").alias("node")).agg(
            F.min("arrives").alias("arrival"), F.lit(hops).alias("hops")
        )

    earliest = checkpoint_eagerly(
        aggregate_arrivals(edges.where(F.col("src") == source), hops=1)
    )
    for hops in itertools.count(1):
        frontier = earliest.where(F.col("hops") == hops).withColumnRenamed(
            "node", "src"
        )
        frontier_count = frontier.count()
        if not frontier_count:
            return earliest
        out_edges = edges.join(
            broadcast_if_small(frontier, frontier_count), [*groups, "src"]
        )
        candidates = aggregate_arrivals(
            out_edges.where(F.col("leaves") >= F.col("arrival") + transfer), hops + 1
        )
        earliest = checkpoint_eagerly(
            first_per_key(
                earliest.unionByName(candidates), node_keys, ["arrival", "hops"]
            )
        )


def _with_self_loops(edges: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add a self-loop flagged `is_loop` for each node, and stage the edges as Parquet."""
    nodes = edges.select(
        *groups, F.explode(F.array("src", "dst")).alias("src")
    ).distinct()
    self_loops = nodes.withColumns({"dst": F.col("src"), "is_loop": F.lit(True)})
    graph = edges.withColumn("is_loop", F.lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )
    return stage_as_parquet(graph, "edges")


def _nodes(graph: DataFrame, groups: Sequence[str]) -> DataFrame:
    return graph.where("is_loop").select(*groups, F.col("src").alias("node"))


def _to_undirected(edges: DataFrame, groups: Sequence[str]) -> DataFrame:
    return edges.selectExpr(*groups, "stack(2, src, dst, dst, src) AS (src, dst)")


def _propagate(
    graph: DataFrame,
    state: DataFrame,
    groups: Sequence[str],
    value_col: str,
    agg_expr: str,
    steps: int,
) -> DataFrame:
    """Send each node's `value_col` along its edges and aggregate the messages with `agg_expr`.

    Runs `steps` iterations. `before` holds each node's value going into the last one.
    """
    aggs = F.expr(f"{agg_expr} AS {value_col}"), F.expr(
        f"max(if(is_loop, {value_col}, NULL)) AS before"
    )
    receiver = F.col("dst").alias("node")
    for _ in range(steps):
        senders = state.selectExpr(*groups, "node AS src", value_col)
        messages = join_per_key(graph, senders, [*groups, "src"])
        state = messages.groupBy(*groups, receiver).agg(*aggs)
    return state


def _iterate_until_converged(
    state: DataFrame, update_fn: Callable[[DataFrame], DataFrame], has_changed: Column
) -> DataFrame:
    """Apply `update_fn` to `state`, a `_propagate` result, until no node matches `has_changed`."""
    while True:
        state = checkpoint_eagerly(state)
        if state.where(has_changed).isEmpty():
            return state
        state = update_fn(state)

"""Graph algorithm tests on inputs that need many iterations, checked against analytical results."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from flightmart.operators.graph import (
    connected_components,
    earliest_arrivals,
    hop_counts,
)
from flightmart.reports.network import compute_airport_pagerank
from flightmart.sources.literals import create_literal_df
from tests.builders import flight, make_df
from tests.comparison import assert_rows, collect_sorted_rows


def test_pagerank_converges_to_stationary_distribution(spark):
    rng = Random(4)
    spokes = [f"S{n}" for n in range(25)]
    legs = [(rng.choice(spokes), "HUB") for _ in range(80)]
    legs += [("HUB", rng.choice(spokes)) for _ in range(80)]
    legs += [
        ("HUB", "DEAD END"),
        ("SOURCE", "HUB"),
        ("ISLE 1", "ISLE 2"),
        ("ISLE 2", "ISLE 1"),
    ]
    flights = [
        flight(n, origin_airport=a, destination_airport=b)
        for n, (a, b) in enumerate(legs)
    ]
    excluded = [
        flight(-1, cancelled=1),
        flight(-2, origin_airport=None),
        flight(-3, destination_airport="AAA"),
    ]

    codes = sorted({code for leg in legs for code in leg})
    counts = np.zeros((len(codes), len(codes)))
    for origin, destination in legs:
        counts[codes.index(origin), codes.index(destination)] += 1
    departures = counts.sum(axis=1)
    counts[departures == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        codes
    )
    stationary_distribution = np.linalg.matrix_power(transition_matrix, 1000)[0]

    result = sorted(
        collect_sorted_rows(
            compute_airport_pagerank(make_df(spark, flights + flights[:9] + excluded))
        )
    )
    assert [row[:2] for row in result] == list(zip(codes, departures))
    assert [row[2] for row in result] == pytest.approx(
        stationary_distribution, rel=0.001
    )
    assert sum(row[2] for row in result) == pytest.approx(1)


def test_hop_counts_follow_long_directed_paths(spark):
    edges = [("long", a, b) for a, b in pairwise(range(15))] + [
        ("short", 1, 14),
        ("short", 0, 1),
    ]
    result = hop_counts(
        create_literal_df(spark, edges, "graph string, src int, dst int"),
        create_literal_df(spark, [("long", 1), ("short", 1)], "graph string, node int"),
        ["graph"],
    )
    long_path_hops = [("long", node, node - 1 if node else None) for node in range(15)]
    assert_rows(
        result, [*long_path_hops, ("short", 0, None), ("short", 1, 0), ("short", 14, 1)]
    )


def test_connected_components_span_long_unordered_chains(spark):
    chain = Random(5).sample(range(10, 90), 80)
    edges = create_literal_df(spark, [*pairwise(chain), (200, 100)], "src int, dst int")
    expected = [*[(node, 10) for node in chain], (100, 100), (200, 100)]
    assert_rows(connected_components(edges), expected)


def test_earliest_arrivals_minimize_time_then_hop_count(spark):
    timetable = [
        ("HUB", "A", 0, 10),
        ("HUB", "B", 0, 50),
        ("A", "B", 15, 20),
        ("B", "C", 55, 60),
        ("A", "MISSED", 14, 16),
        ("A", "HUB", 15, 16),
    ]
    edges = create_literal_df(
        spark, timetable, "src string, dst string, leaves int, arrives int"
    )
    assert_rows(
        earliest_arrivals(edges, "HUB", transfer=5),
        [("A", 10, 1), ("B", 20, 2), ("C", 60, 2)],
    )

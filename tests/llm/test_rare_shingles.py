"""Tests for prefix filter recall on aligned windows and candidate pruning, using synthetic text."""

from itertools import combinations, product
from random import Random

import pytest

from flightmart.llm.claims import CHUNK_BYTES
from flightmart.llm.rare_shingles import PrefixFilter
from flightmart.llm.tasks import prepare_tasks
from flightmart.operators.sizing import BROADCAST_ROWS
from tests.builders import settings
from tests.llm.samples import documents, words


def make_candidate_regions_df(spark, texts):
    prepare_tasks(spark)
    return documents(spark, enumerate(map(" ".join, texts))).selectExpr(
        "doc_id AS region",
        "doc_id",
        "doc_id AS text_key",
        "0L AS start",
        "true AS has_candidate",
        "binary(text) AS text",
        "cast(array() AS array<struct<first_window long, last_window long>>) AS settled",
    )


def test_repeated_word_run_is_indexed_once_per_position(spark):
    regions_df = make_candidate_regions_df(spark, [["ha"] * 300, ["ha"] * 400])
    _, postings_df = PrefixFilter(5, 46, 0.8).probes_and_holders(regions_df)
    assert sorted((row.doc_id, row.word) for row in postings_df.collect()) == [
        (0, position) for position in range(251)
    ]


def test_varied_text_does_not_generate_per_slot_probes(spark):
    regions_df = make_candidate_regions_df(spark, [words(0, 200)] * 2)
    probes_df, _ = PrefixFilter(5, 46, 0.8).probes_and_holders(regions_df)
    assert {(row.doc_id, row.window, row.slot) for row in probes_df.collect()} == {
        (1, window_index, -1) for window_index in range(151)
    }


def are_similar_and_aligned(window, source_window):
    shared_words = set(window) & set(source_window)
    is_aligned = all(source_window[window.index(word)] == word for word in shared_words)
    return is_aligned and len(shared_words) >= 0.8 * len({*window, *source_window})


@pytest.mark.parametrize(
    "limits",
    [{}, {CHUNK_BYTES.setting: 150, BROADCAST_ROWS.setting: 1}],
    ids=["one chunk", "many chunks and a full sieve"],
)
def test_candidates_include_all_similar_aligned_window_pairs(spark, limits):
    rng, width, texts = Random(0), 10, []
    for vocab_size in (2, 4, 6, 10, 15, 20):
        original = rng.choices("abcdefghijklmnopqrst"[:vocab_size], k=40)
        texts += [
            [new_word if rng.random() < 0.1 else word for word in original]
            for new_word in "uvw"
        ]
    texts += [list("abcdefghijkl"), list("abcdexghijkl")]
    windows = [
        [text[n : n + width] for n in range(len(text) - width + 1)] for text in texts
    ]
    similar_pairs = {
        (doc_id, window_index, source_id)
        for source_id, doc_id in combinations(range(len(texts)), 2)
        for (window_index, window), source_window in product(
            enumerate(windows[doc_id]), windows[source_id]
        )
        if are_similar_and_aligned(window, source_window)
    }
    with settings(spark, limits):
        probes_df, postings_df = PrefixFilter(1, width, 0.8).probes_and_holders(
            make_candidate_regions_df(spark, texts)
        )
        sources_df = postings_df.selectExpr(
            "shingle", "slot", "size", "doc_id AS source"
        )
        candidates_df = probes_df.join(sources_df, ["shingle", "slot"]).where(
            "size BETWEEN least AND most"
        )
        candidate_pairs = set(
            map(
                tuple,
                candidates_df.select("doc_id", "window", "source").distinct().collect(),
            )
        )
    assert candidate_pairs >= similar_pairs > {(19, 0, 18)}

"""Tests for the quality rule cascade and the positive-unlabelled quality classifier."""

import zlib

import pytest
from pyspark.sql import functions as F

from flightmart.llm import jobs
from flightmart.llm.quality_model import fit_quality_model
from flightmart.llm.quality_rules import (
    RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    plan_cascade,
)
from flightmart.sources.literals import create_literal_df
from tests.comparison import assert_rows
from tests.llm.brute_force import compute_rule_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_prose,
    with_conflicting_columns,
)

# 30% of the texts are junk.
MIXED_QUALITY_TEXTS = {
    n: junk(n // 10 + n) if n % 10 < 3 else generate_prose(n, 30 + n % 90)
    for n in range(600)
}


def in_order(rules):
    return [CascadeStep(rule, 0, 0) for rule in rules]


def test_rule_counts_handle_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e x a b c d e f a b c d",
        generate_prose(1),
        generate_prose(1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    count_cols = list(compute_rule_counts(""))
    result_df = apply_cascade(docs_df, plan_cascade(docs_df), report=count_cols).select(
        *count_cols, "kept"
    )
    assert_rows(
        result_df,
        [
            (*compute_rule_counts(text).values(), text == generate_prose(1))
            for text in texts
        ],
    )


def test_cascade_keeps_only_prose_regardless_of_rule_order(spark):
    docs_df = documents(spark, MIXED_QUALITY_TEXTS)
    for steps in (
        plan_cascade(docs_df, sample_rows=200),
        in_order(RULES),
        in_order(RULES[::-1]),
    ):
        accepted_df = apply_cascade(docs_df, steps).where("kept").select("doc_id")
        assert_rows(accepted_df, [(n,) for n in MIXED_QUALITY_TEXTS if n % 10 >= 3])


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    def make_predicate(cost, should_reject):
        return lambda text: sum(range(cost)) >= 0 and should_reject(text.n_words)

    rules = [
        Rule("never", make_predicate(2_000, lambda n_words: False)),
        Rule("dear", make_predicate(200_000, lambda n_words: n_words <= 90)),
        Rule("redundant", make_predicate(20_000, lambda n_words: n_words <= 40)),
        Rule("cheap", make_predicate(2_000, lambda n_words: n_words <= 50)),
    ]
    steps = plan_cascade(documents(spark, {n: "w " * n for n in range(1, 101)}), rules)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.5),
        ("dear", 0.8),
        ("never", 0),
        ("redundant", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda t: not t.n_words),
        Rule("one", lambda t: 1 / t.n_words == 1),
    ]
    result_df = apply_cascade(
        documents(spark, {0: "", 1: "a", 2: "a b"}), in_order(rules)
    )
    assert_rows(
        result_df.select("doc_id", "rejected_by"), [(0, "empty"), (1, "one"), (2, None)]
    )


def test_empty_input_preserves_rule_order(spark):
    steps = plan_cascade(documents(spark, {}))
    assert tuple(step.rule for step in steps) == RULES
    assert apply_cascade(documents(spark, {}), steps).isEmpty()


def test_rules_job_on_sample_data(spark, sample_dir, sample_texts):
    for row in jobs.quality_rule_verdicts(spark, sample_dir).collect():
        expected_counts = compute_rule_counts(sample_texts[row.doc_id])
        assert {name: row[name] for name in expected_counts} == expected_counts
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *MIXED_QUALITY_TEXTS.items(),
        (None, generate_prose(0)),
        (600, None),
        (601, ""),
        (5, MIXED_QUALITY_TEXTS[5]),
    ]
    positive_ids = [n for n in MIXED_QUALITY_TEXTS if n % 10 in (5, 6)] + [
        5,
        600,
        999,
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    return fit_quality_model(
        docs_df, create_literal_df(spark, zip(positive_ids), "doc_id long")
    )


def test_class_prior_matches_fraction_of_high_quality_texts(model):
    assert model.prior == pytest.approx(0.7, abs=0.04)


def test_model_trained_without_negative_labels_classifies_unseen_texts(spark, model):
    unseen_texts = {
        n: junk(n) if n % 2 else generate_prose(n) for n in range(1000, 1100)
    }
    accepted_df = model.score(documents(spark, unseen_texts)).where(
        F.col("score") >= jobs.QUALITY_THRESHOLD
    )
    assert_rows(
        accepted_df.select("doc_id"), [(n,) for n in unseen_texts if n % 2 == 0]
    )


def test_edge_case_texts_get_valid_deterministic_scores(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    scores = model.score(docs_df).select("text", "score").distinct().collect()
    assert len(scores) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score <= (1 if (text or "").strip() else 0) for text, score in scores
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: generate_prose(1)}], ids=["no texts", "none trusted"]
)
def test_model_without_positive_labels_accepts_all_non_blank_texts(spark, texts):
    model = fit_quality_model(documents(spark, texts), documents(spark, {}))
    assert_rows(
        model.score(documents(spark, {1: junk(1), 2: None})).drop("text"),
        [(1, 1), (2, 0)],
    )


def test_classifier_job_on_held_out_documents(spark, larger_sample_dir):
    labels_df = jobs.read_table(spark, larger_sample_dir, "labels")
    rows = (
        jobs.quality_scores(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for quality in (0, 1):
        hits = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert sum(hits) >= 0.9 * len(hits) > 0

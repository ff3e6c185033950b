"""Tests for compression-based language ID on synthetic languages and held-out documents."""

import zlib

import pytest

from flightmart.llm import jobs
from flightmart.llm.language_id import fit_language_model
from flightmart.sources.literals import create_literal_df
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_prose(n, language=lang))
        for lang in SYLLABLES
        for n in range(40)
    ]
    edge_cases = [
        (None, generate_prose(1)),
        ("digits", "12 34"),
        ("north", None),
        *[("south", "ñe dó")] * 500,
    ]
    return fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, rows + edge_cases)),
        sample_texts=30,
    )


def test_dictionaries_are_bounded_and_use_only_labelled_texts_with_letters(model):
    assert list(model.dictionaries) == ["south", "east", "north"]
    assert all(
        20 * 200 < len(text.decode()) < 30 * 260 for text in model.dictionaries.values()
    )


def test_identifies_unseen_texts_regardless_of_case_and_length(spark, model):
    rows = [
        (lang, generate_prose(100 + n, n, lang))
        for lang in SYLLABLES
        for n in (8, 40, 20_000)
    ]
    rows += [(lang, text.upper().replace(" ", "!! ")) for lang, text in rows]
    predictions_df = model.identify(make_labelled_df(spark, rows)).select(
        "lang", "language"
    )
    assert_rows(predictions_df, [(lang, lang) for lang, _ in rows])


def test_scores_full_text_rather_than_prefix(spark, model):
    text = generate_prose(1, 1000, "east") + generate_prose(2, 9000, "north")
    assert (
        model.identify(documents(spark, {1: text})).first().closest_language == "north"
    )


def test_rejects_low_margin_and_breaks_ties_by_language_frequency(spark, model):
    row = model.identify(documents(spark, {1: "αβγ δεζ"})).first()
    assert (row.closest_language, row.margin, row.language) == ("south", 0, "und")


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = model.identify(docs_df).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.closest_language in SYLLABLES) == any(
            map(str.isalpha, row.text or "")
        )
        assert 0 <= row.margin <= 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("north", generate_prose(1))], "north")]
)
def test_handles_empty_and_single_language_training_data(spark, rows, expected):
    model = fit_language_model(make_labelled_df(spark, rows))
    assert (
        model.identify(documents(spark, {1: generate_prose(2)}))
        .first()
        .closest_language
        == expected
    )
    assert model.identify(documents(spark, {})).isEmpty()


def test_job_accuracy_on_held_out_documents(spark, larger_sample_dir):
    labels_df = jobs.read_table(spark, larger_sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0

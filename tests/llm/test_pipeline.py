"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightmart.llm import bpe
from flightmart.llm.tasks import materialise_and_clean_shuffle
from flightmart.sources.literals import create_literal_df
from tests.comparison import assert_rows
from tests.llm.samples import documents, junk, generate_prose, with_conflicting_columns

CLEAN_TEXTS = {n: generate_prose(n, 20 + n) for n in range(150)}
JUNK_TEXTS = {n: junk(n) for n in range(200, 240)} | {240: None, 241: ""}
TOO_SHORT, COPY, QUOTING = 150, 151, 152
INJECTED_TEXTS = {
    TOO_SHORT: generate_prose(150, 9),
    COPY: CLEAN_TEXTS[90],
    QUOTING: f"{generate_prose(152)}\n{CLEAN_TEXTS[60]}",
}


def write_tables(spark, data_dir, texts):
    docs_df = documents(spark, texts).selectExpr(
        "*", "string(NULL) AS lang", "length(text) n_chars"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, 1) for n in texts if n not in JUNK_TEXTS and n % 2 == 0] + [
        (200, 0),
        (1, None),
    ]
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output_and_preserves_clean_texts(
    spark, tmp_path, tokenizer_dir
):
    data_dir = write_tables(spark, tmp_path, CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        CLEAN_TEXTS | INJECTED_TEXTS,
        CLEAN_TEXTS | {n: INJECTED_TEXTS[n] for n in (COPY, QUOTING)},
        CLEAN_TEXTS | {QUOTING: INJECTED_TEXTS[QUOTING]},
        CLEAN_TEXTS | {QUOTING: f"{generate_prose(152)}\n"},
    ]
    for (name, stage), texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = materialise_and_clean_shuffle(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        expected = [(n, text, len(text), "x", "x") for n, text in texts.items()]
        assert_rows(
            result_df.select("doc_id", "text", "n_chars", "score", "kept_text"),
            expected,
        )
        docs_df = result_df

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    without_eos_df = pieces_df.withColumn(
        "ids", F.expr("substring(ids, 1, length(ids) - 4)")
    )
    decoded_df = bpe.decode(without_eos_df, tokenizer_dir / "byte_bpe_50k.json")
    assert_rows(decoded_df.select("doc_id", "decoded"), expected_by_stage[-1].items())


@pytest.mark.parametrize(
    "texts", [{}, CLEAN_TEXTS], ids=["no documents", "only clean documents"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
    assert_rows(pieces_df.select("doc_id"), zip(texts))

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the source table directory, and
processes the full output of the previous stage. All but the last preserve the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import jobs, packing
from flightmart.llm.quality_rules import apply_cascade, plan_cascade
from flightmart.llm.repeats import remove_repeats
from flightmart.llm.simhash import drop_near_duplicates
from flightmart.llm.tasks import materialise_and_clean_shuffle


def keep_good_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = jobs.quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return (
        model.score(_wrap_rows(docs))
        .where(F.col("score") >= jobs.QUALITY_THRESHOLD)
        .select("row.*")
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts."""
    return (
        apply_cascade(_wrap_rows(docs), plan_cascade(docs))
        .where("kept")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping one copy of each near-duplicate group's first document."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings duplicated from earlier documents and update `n_chars` for changed rows.

    No documents are dropped, even if their text becomes empty.
    """
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        remove_repeats(_wrap_rows(docs, without_text=True))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's `ids` and position in a sequence."""
    return packing.pack(jobs.token_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_scores),
    ("quality_rules", keep_rule_abiding),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select `doc_id`, `text` and a full `row` struct, so columns added later cannot collide."""
    row = F.struct("*")
    if without_text:
        row = row.withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))

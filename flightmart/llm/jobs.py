"""Jobs that run the text operators on a directory of tables, each stored as `<name>.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id` and `quality` (1 for high-quality text), for a subset of the documents
- `embeddings`: `vec_id`, `embedding`

Each job takes `(spark, data_dir)`, processes the whole table and returns row-level results.
Tokenizer files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import bpe, packing, quality_rules
from flightmart.llm.language_id import fit_language_model
from flightmart.llm.multi_index import build_index
from flightmart.llm.passages import remove_near_duplicate_passages
from flightmart.llm.quality_model import QualityModel, fit_quality_model
from flightmart.llm.repeats import remove_repeats
from flightmart.llm.simhash import near_duplicate_groups
from flightmart.sources.raw import raw_path

QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_NEIGHBOURS = 10

_RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir, name))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of both forms."""
    tokenizer_path = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_path)
    return bpe.decode(encoded, tokenizer_path).select(
        "doc_id",
        (F.length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each `vec_id` divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    return index.search(
        queries, NUM_NEIGHBOURS, index.candidates_for_recall(NUM_NEIGHBOURS)
    ).drop("cell")


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document statistics."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        *_removal_counts(), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence margin, training on an 80% split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    predictions = fit_language_model(docs.where(~F.col("held_out"))).identify(docs)
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("closest_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("language").alias("lang_accepted"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, and flags for failing the base rules and passing all rules."""
    docs = read_table(spark, data_dir, "documents")
    results = quality_rules.apply_cascade(
        docs, quality_rules.plan_cascade(docs), _RULE_COUNTS
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    too_repetitive = 100 * n_repeat_words > quality_rules.MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < quality_rules.MIN_WORDS) | too_repetitive
    return results.select(
        "doc_id", *_RULE_COUNTS, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def texts_without_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that have a near duplicate in an earlier document."""
    cleaned = remove_near_duplicate_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        *_removal_counts(), "removed", "source_ids", F.col("kept_text").alias("text")
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the training split, using only the positive labels."""
    positive_labels = labels.where(F.col("quality") == 1)
    return fit_quality_model(docs.where(~_is_quality_holdout()), positive_labels)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, with `ids` and `ids_crc32`."""
    encoded = bpe.encode(docs, _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(4) == 2


def _removal_counts() -> list[Column]:
    return [
        F.col("doc_id"),
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        F.col("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)

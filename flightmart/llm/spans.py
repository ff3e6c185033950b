"""Remove byte spans from documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.claims import text_key
from flightmart.llm.tasks import text_bytes, with_computed_columns
from flightmart.storage import unique_name


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every row of `docs` with the byte ranges [`start`, `end`) in `spans` removed.

    `spans` identifies a text by `doc_id` and `text_key`; its `source_id` is the document that the
    span duplicates. Spans may overlap. The following columns are added or replaced:

    - `removed`: the merged, sorted ranges of removed bytes, as `start` and `end`;
    - `n_removed`: the number of bytes removed;
    - `source_ids`: the sorted source IDs of the spans;
    - `kept_bytes`: the remaining bytes, concatenated;
    - `kept_text`: `kept_bytes` decoded as UTF-8, dropping partial characters. Null if `text` is
      null.
    """
    match_col = unique_name("_found_")
    spans_by_text = spans.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("source_id")).alias("sources"),
    )
    join_cond = (F.col(match_col)["doc_id"] == F.col("doc_id")) & (
        F.col(match_col)["text_key"] == text_key()
    )
    joined = docs.join(
        spans_by_text.select(F.struct("*").alias(match_col)), join_cond, "left"
    )

    # Texts with no spans to remove stay in the JVM and are not serialised to Python.
    has_spans = F.col(match_col).isNotNull()
    cleaned = with_computed_columns(
        joined,
        F.struct(
            F.when(has_spans, text_bytes()).alias("text"),
            F.col(match_col)["spans"].alias("spans"),
        ),
        _remove_spans_batch,
        "removed array<struct<start long, end long>>, n_removed long, kept_bytes binary, "
        "kept_text string",
    )
    return cleaned.withColumns(
        {
            "kept_bytes": F.when(has_spans, F.col("kept_bytes")).otherwise(
                text_bytes()
            ),
            "kept_text": F.when(has_spans, F.col("kept_text")).otherwise(F.col("text")),
            "source_ids": F.coalesce(
                F.col(match_col)["sources"], F.array().cast("array<long>")
            ),
        }
    ).drop(match_col)


def _remove_spans_batch(rows: pa.StructArray) -> list:
    texts, spans = (column.to_pylist() for column in rows.flatten())
    removed = [_merged(doc_spans or []) for doc_spans in spans]
    kept_bytes = [
        _remove_byte_ranges(text or b"", ranges) for text, ranges in zip(texts, removed)
    ]
    n_removed = [
        sum(span["end"] - span["start"] for span in ranges) for ranges in removed
    ]
    return [
        removed,
        n_removed,
        kept_bytes,
        [data.decode(errors="ignore") for data in kept_bytes],
    ]


def _merged(spans: list[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_byte_ranges(text: bytes, ranges: list[dict]) -> bytes:
    starts = [0, *(r["end"] for r in ranges)]
    ends = [*(r["start"] for r in ranges), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))

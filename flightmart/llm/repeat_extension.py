"""Extend repeats beyond the passages in which a suffix array found them.

Past the end of a passage, a repeat's occurrences may keep matching and then diverge a few at a
time. Each divergence ends another maximal repeat. A galloping search finds these points: the stride
grows exponentially, and any step in which occurrences diverge is searched again with smaller
strides, down to single bytes. The number of rounds is therefore logarithmic in the length of the
longest repeat, regardless of nesting depth. Occurrences are compared only through aggregations, so
there is no limit on a repeat's frequency.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tasks import materialise_and_clean_shuffle
from flightmart.operators.joins import join_per_key

# Steps per round, and therefore the factor by which the stride grows or shrinks.
_STRIDES_PER_ROUND = 32

_POSITION_COLUMNS = ["doc_id", "text_key", "start"]


def extend_to_maximal_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return occurrences of the repeats that are maximal in `texts` and in multiple documents.

    An occurrence has `repeat_id`, `doc_id`, `text_key`, `start` and `length`. A repeat flagged
    `is_open` also represents all longer repeats that have it as a prefix. Adds `source_id`.
    """
    active = occurrences.select(
        *_POSITION_COLUMNS,
        "length",
        _digest(F.col("repeat_id").cast("string")).alias("repeat_id"),
        F.lit(1).cast("long").alias("stride"),
        F.when(F.col("is_open"), _STRIDES_PER_ROUND).otherwise(0).alias("steps"),
    )
    finished = []
    while not finished or not active.isEmpty():
        extended = materialise_and_clean_shuffle(
            _extend_occurrences(active, texts), "steps"
        )
        pruned = materialise_and_clean_shuffle(_prune_occurrences(extended), "repeats")
        finished.append(pruned.where("stride = 0"))
        active = pruned.where("stride > 0")
    maximal = reduce(DataFrame.union, finished)
    return maximal.withColumn("repeat_id", F.lower(F.hex("repeat_id"))).drop(
        "stride", "steps"
    )


def _extend_occurrences(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each occurrence by 0 to `steps` strides and hash its `left` and `right` context.

    `left` covers one byte and `right` one stride. Each is null if it would run outside the text.
    """
    with_context = occurrences.join(texts, ["doc_id", "text_key"]).withColumns(
        {
            "left": F.expr("if(start > 0, xxhash64(substring(text, start, 1)), NULL)"),
            "ahead": F.expr(
                "substring(text, start + length + 1, (steps + 1) * stride)"
            ),
        }
    )
    step = F.expr("explode(sequence(0, least(steps, length(ahead) div stride)))")
    extension = F.expr("substring(ahead, 1, step * stride)")
    right_context = F.expr("substring(ahead, step * stride + 1, stride)")
    return with_context.withColumn("step", step).select(
        *_POSITION_COLUMNS,
        F.expr("length + step * stride").alias("length"),
        _digest(F.concat("repeat_id", extension)).alias("repeat_id"),
        "stride",
        (F.col("step") == _STRIDES_PER_ROUND).alias("is_furthest"),
        "left",
        F.when(
            F.length(right_context) == F.col("stride"), F.xxhash64(right_context)
        ).alias("right"),
    )


def _prune_occurrences(extended: DataFrame) -> DataFrame:
    """Keep occurrences that lead to a maximal repeat and set their next `stride` (0 once maximal).

    Repeats confined to one document or always preceded by the same byte are dropped.
    """

    def varies(col_name: str) -> Column:
        return (F.count(col_name) < F.count("*")) | (F.min(col_name) < F.max(col_name))

    repeats = extended.groupBy("repeat_id", "stride", "is_furthest").agg(
        F.min("doc_id").alias("source_id"),
        (varies("doc_id") & varies("left")).alias("may_be_maximal"),
        varies("right").alias("parts"),
    )
    candidates = repeats.where("may_be_maximal AND (parts OR is_furthest)").selectExpr(
        "repeat_id",
        "source_id",
        f"if(is_furthest, stride * {_STRIDES_PER_ROUND}, stride div {_STRIDES_PER_ROUND}) AS stride",
        f"if(is_furthest, {_STRIDES_PER_ROUND}, {_STRIDES_PER_ROUND} - 1) AS steps",
    )
    return join_per_key(
        extended.select("repeat_id", *_POSITION_COLUMNS, "length"),
        candidates,
        ["repeat_id"],
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))

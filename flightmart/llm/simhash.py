"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into d + 2 blocks, fingerprints that differ in at most d bits match in at least two
blocks. Joining on every pair of blocks therefore finds all candidate pairs, which are then verified
by Hamming distance. Oversized buckets are never self-joined: their remaining bits are split into
blocks in the same way until every bucket is within the size limit.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightmart.llm.tasks import (
    materialise_and_clean_shuffle,
    text_bytes,
    with_computed_columns,
)
from flightmart.operators.graph import connected_components
from flightmart.tables.catalog import identifier

_HASH_SEED = 42
_BUCKET_KEY = ["mask", "bits"]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash `fingerprint` of each full `text`, as a signed integer.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text with too few words forms a single shingle,
    and a null or blank text yields 0. An existing `fingerprint` column is replaced.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, text_bytes(), compute_fingerprints, "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_rows: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum `doc_id`).

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Texts with no
    words are grouped like any others. Duplicate rows are preserved; rows with a null `doc_id` are
    excluded. `max_bucket_rows` bounds the work per bucket and does not affect the result.
    """
    texts = docs.select("doc_id", "text").dropna(subset=["doc_id"])
    members = materialise_and_clean_shuffle(
        with_fingerprints(texts, shingle_words).drop("text"), "fingerprints"
    )
    nodes = materialise_and_clean_shuffle(
        members.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes"
    )
    edges = materialise_and_clean_shuffle(
        find_near_duplicate_pairs(nodes, max_distance, max_bucket_rows), "links"
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    labels = labelled.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return members.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the minimum `doc_id` from each group in `near_duplicate_groups`.

    Columns are unchanged. Rows sharing a `doc_id` are kept or dropped together and deduplicated by
    text. Rows with a null `doc_id` are kept. Texts are compared only for duplicate IDs.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_later = F.bool_or(F.col("doc_id") != F.col("component_id")).alias("is_later")
    id_stats = groups.groupBy("doc_id").agg(is_later, F.count("*").alias("row_count"))
    duplicates = materialise_and_clean_shuffle(
        id_stats.where("is_later OR row_count > 1").drop("row_count"), "surplus"
    )
    result = docs.join(duplicates, "doc_id", "anti")
    repeated_ids = duplicates.where("NOT is_later")
    if not repeated_ids.isEmpty():
        deduplicated = docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id", "text"]
        )
        result = result.union(deduplicated)
    return result.select(*map(identifier, docs.columns))


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return `node` pairs (`src` < `dst`) whose fingerprints differ in at most `max_distance` bits.

    `nodes` must be unique on `fingerprint`, which bounds the number of matches per node.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("beyond 8 bits, blocks are too short to narrow the search")
    # Splitting stops at `max_distance` unmasked bits, where a bucket has at most this many rows.
    limit = max(max_bucket_rows, 2**max_distance)
    members = nodes.select("node", "fingerprint", F.lit(0).alias("mask"))
    masks = [0]
    pair_dfs = []
    while masks:
        bucketed = _refine_buckets(members, masks, max_distance)
        sizes = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized = materialise_and_clean_shuffle(
            sizes.where(F.col("count") > limit).select(*_BUCKET_KEY), "crowded"
        )
        pair_dfs.append(
            _verify_pairs(bucketed.join(oversized, _BUCKET_KEY, "anti"), max_distance)
        )
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            members = materialise_and_clean_shuffle(
                bucketed.join(oversized, _BUCKET_KEY, "semi"), "crowd"
            )
    return reduce(DataFrame.union, pair_dfs).distinct()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _refine_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each member into one row per pair of unmasked blocks, adding the pair to `mask`."""
    refined_masks = F.map_from_arrays(
        F.lit(np.array(masks, np.int64)),
        F.array(*(F.lit(_refine_mask(mask, max_distance)) for mask in masks)),
    )
    bucketed = members.withColumn("mask", F.explode(refined_masks[F.col("mask")]))
    if len(masks) > 1:
        bucketed = bucketed.distinct()
    return bucketed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_mask(mask: int, max_distance: int) -> np.ndarray:
    bits = np.int64(1) << np.arange(64)
    unmasked_bits = bits[bits & mask == 0]
    num_blocks = max_distance + 2
    blocks = [
        np.bitwise_or.reduce(unmasked_bits[i::num_blocks]) for i in range(num_blocks)
    ]
    return np.array([mask | a | b for a, b in itertools.combinations(blocks, 2)])


def _verify_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    src = bucketed.selectExpr(*_BUCKET_KEY, "node AS src", "fingerprint AS one")
    dst = bucketed.selectExpr(*_BUCKET_KEY, "node AS dst", "fingerprint AS other")
    is_match = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    return (
        src.join(dst, _BUCKET_KEY)
        .where("src < dst")
        .where(is_match)
        .select("src", "dst")
    )

"""Find the first document containing each key, when every document has many keys.

Both substring operators compute a 64-bit key every few words, and need the first occurrence of
each key found in multiple documents. Keys far outnumber documents, so they are shuffled as packed
arrays of claims, where a claim records a key's first occurrence within a chunk:

1. Texts are hash-partitioned into chunks of a few megabytes. Each chunk emits one claim per
   distinct key, so even a hot key found in most documents costs only one claim per chunk.
2. Claims are bucketed by key. Keys found in only one document, the vast majority, are dropped.
   Each remaining claim is resolved to the earliest claim for its key.
3. Resolved claims are cogrouped with the chunks, which reuse their shuffled texts and recompute
   the keys.

A key is identified by its bucket plus 32 bits. About one in ten thousand therefore collides with
another key, consistently across all occurrences, so callers must verify matches against the texts.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.arrays import to_binary_array, changes, flatten_bytes
from flightmart.llm.tasks import (
    arrow_schema,
    to_record_batch,
    prepare_tasks,
    materialise_and_clean_shuffle,
    text_bytes,
)
from flightmart.operators.sizing import SizeThreshold

# Target size of the text that a task holds in memory at once.
CHUNK_BYTES = SizeThreshold("spark.flightmart.chunkBytes", 3 << 20)

_CLAIM_DTYPE = np.dtype(
    [("key", "<u4"), ("place", "<u4"), ("doc_id", "<i8"), ("is_shared", "?")]
)
_PACKED_CLAIMS_SCHEMA = "chunk long, bucket long, claims binary"


@dataclass(frozen=True)
class Chunk:
    """A batch of texts sorted by `doc_ids`. Text n is `data[offsets[n]:offsets[n + 1]]`."""

    doc_ids: np.ndarray
    text_keys: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class KeyedItems(Protocol):
    """Items extracted from a chunk. Items with the same `key` are ordered by `text`, then `place`."""

    key: np.ndarray
    text: np.ndarray
    place: np.ndarray


@dataclass(frozen=True)
class FirstClaims:
    """Indices of items whose key is in multiple documents, with its first `doc_id` and `place`."""

    which: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray


def text_key() -> Column:
    """Return a hash that, together with `doc_id`, identifies a text even when rows share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_bytes())


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return deduplicated rows of `doc_id`, `text_key` and `text` as bytes.

    Rows with a null id or a null or empty text are dropped. Only texts with a duplicate id are
    compared, and they are deduplicated map-side before the shuffle, so a heavily repeated row
    does not cause skew.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        text_bytes().alias("text"),
    ).dropna(subset=["doc_id"])
    duplicate_ids = materialise_and_clean_shuffle(
        keyed_docs.groupBy("doc_id").count().where("count > 1").drop("count"),
        "repeated",
    )
    texts = keyed_docs.where(F.length("text") > 0)
    if duplicate_ids.isEmpty():
        return texts
    deduplicated = texts.join(duplicate_ids, "doc_id", "semi").distinct()
    return texts.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)


def map_with_first_claims[Things: KeyedItems](
    texts: DataFrame,
    extract_items: Callable[[Chunk], Things],
    build_columns: Callable[[Chunk, Things, FirstClaims], Sequence],
    output_ddl: str,
    with_places: bool = True,
) -> DataFrame:
    """Apply `build_columns` to each chunk, its extracted items and their first claims.

    `texts` must come from `distinct_texts`. `build_columns` is called only for chunks with a
    shared key, and must return columns matching the schema `output_ddl`. If the first `place` is
    not needed, `with_places=False` sets it to 0 throughout, which compresses slightly better.
    """
    prepare_tasks(texts.sparkSession)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_chunks = max(1, math.ceil(total_bytes / CHUNK_BYTES.of(texts.sparkSession)))
    texts = texts.withColumn("chunk", F.pmod("text_key", num_chunks))
    packed_schema = arrow_schema(_PACKED_CLAIMS_SCHEMA)
    output_schema = arrow_schema(output_ddl)

    def compute_slots(items: KeyedItems) -> np.ndarray:
        """Return each key's hash slot: bucket in the high 32 bits, truncated key in the low 32."""
        return items.key % np.uint64(num_chunks << 32)

    def emit_claims(key: tuple, rows: pa.Table) -> pa.Table:
        chunk = _build_chunk(rows)
        items = extract_items(chunk)
        doc_ids = chunk.doc_ids[items.text]
        positions = items.place * with_places
        buckets, claims = _distinct_claims(compute_slots(items), doc_ids, positions)
        return _pack_claims(
            np.full(len(claims), key[0].as_py()), buckets, claims, packed_schema
        )

    def resolve_claims(key: tuple, packed_claims: pa.Table) -> pa.Table:
        chunk_ids, claims = _unpack_claims(packed_claims, "chunk")
        shared_indices, earliest = _earliest_claims(claims)
        buckets = np.full(len(shared_indices), key[0].as_py())
        return _pack_claims(chunk_ids[shared_indices], buckets, earliest, packed_schema)

    def build_chunk_output(rows: pa.Table, packed_claims: pa.Table) -> pa.Table:
        if not len(packed_claims):
            return output_schema.empty_table()
        chunk, (buckets, resolved_claims) = _build_chunk(rows), _unpack_claims(
            packed_claims, "bucket"
        )
        items = extract_items(chunk)
        resolved_slots = pd.Index(
            buckets.astype(np.uint64) << 32 | resolved_claims["key"]
        )
        match_indices = resolved_slots.get_indexer(compute_slots(items))
        earliest = resolved_claims.take(match_indices[match_indices >= 0])
        first_claims = FirstClaims(
            np.flatnonzero(match_indices >= 0), earliest["doc_id"], earliest["place"]
        )
        return pa.Table.from_batches(
            [to_record_batch(build_columns(chunk, items, first_claims), output_schema)]
        )

    claims = texts.groupBy("chunk").applyInArrow(emit_claims, _PACKED_CLAIMS_SCHEMA)
    resolved_claims = claims.groupBy("bucket").applyInArrow(
        resolve_claims, _PACKED_CLAIMS_SCHEMA
    )
    return (
        texts.groupBy("chunk")
        .cogroup(resolved_claims.groupBy("chunk"))
        .applyInArrow(build_chunk_output, output_ddl)
    )


def _build_chunk(rows: pa.Table) -> Chunk:
    rows = rows.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
    return Chunk(
        rows["doc_id"].to_numpy(),
        rows["text_key"].to_numpy(),
        *flatten_bytes(rows["text"]),
    )


def _distinct_claims(
    slots: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and earliest claim for each distinct slot, sorted by slot."""
    order = np.argsort(slots)
    group_starts = np.flatnonzero(changes(slots[order]))
    first = np.minimum.reduceat(order, group_starts)
    last = np.maximum.reduceat(order, group_starts)
    claims = np.empty(len(group_starts), _CLAIM_DTYPE)
    claims["key"], claims["place"], claims["doc_id"] = (
        slots[first],
        positions[first],
        doc_ids[first],
    )
    claims["is_shared"] = claims["doc_id"] != doc_ids[last]
    return (slots[first] >> 32).astype(np.int64), claims


def _earliest_claims(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of claims whose key is in multiple documents, and the earliest claim for each."""
    claim_indices = np.arange(len(claims))
    sorted_entries = np.sort(claims["key"].astype(np.int64) << 32 | claim_indices)
    is_group_start = changes(sorted_entries >> 32)
    duplicate_positions = np.flatnonzero(
        ~(is_group_start & np.roll(is_group_start, -1))
    )
    duplicate_indices = sorted_entries[duplicate_positions] & 0xFFFFFFFF
    is_group_start = is_group_start[duplicate_positions]
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = np.ones(len(duplicate_indices), bool)
    for column in (
        claims["doc_id"][duplicate_indices],
        claims["place"][duplicate_indices],
        duplicate_indices,
    ):
        group_min = np.minimum.reduceat(
            np.where(is_earliest, column, np.iinfo(column.dtype).max), group_starts
        )
        is_earliest &= column == group_min[group_ids]
    claim_indices[duplicate_indices] = duplicate_indices[is_earliest][group_ids]
    # Rows that share a doc_id may land in different chunks, and then count as separate documents.
    is_shared = claims["is_shared"].copy()
    is_shared[duplicate_indices] = True
    shared_indices = np.flatnonzero(is_shared)
    return shared_indices, claims.take(claim_indices[shared_indices])


def _pack_claims(
    chunk_ids: np.ndarray, buckets: np.ndarray, claims: np.ndarray, schema: pa.Schema
) -> pa.Table:
    """Serialise each run of consecutive claims with the same chunk and bucket into one row."""
    run_starts = np.flatnonzero(changes(chunk_ids, buckets))
    packed = to_binary_array(
        claims.view(np.uint8),
        np.append(run_starts, len(claims)) * _CLAIM_DTYPE.itemsize,
    )
    return pa.Table.from_batches(
        [to_record_batch([chunk_ids[run_starts], buckets[run_starts], packed], schema)]
    )


def _unpack_claims(
    packed_claims: pa.Table, source_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `source_column` value for each claim, and the deserialised claims."""
    data, offsets = flatten_bytes(packed_claims["claims"])
    counts = np.diff(offsets) // _CLAIM_DTYPE.itemsize
    return np.repeat(packed_claims[source_column].to_numpy(), counts), data.view(
        _CLAIM_DTYPE
    )

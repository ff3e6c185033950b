"""Detect near-duplicate passages across documents using compact windows.

1. For each hash function, group a text's subsequences by min-hash using its Cartesian tree.
2. Interval-join the windows of each band's hash functions to find subsequences that share a
   signature. Link each only to the earliest document with that signature, so a passage that appears
   in most documents costs only a few links per copy.
3. Run a second interval join across bands to keep the subsequences with enough previously seen
   signatures.
4. Align these candidates with each of their sources and verify them by exact Jaccard similarity.
5. A source that matches most of a passage but misses the threshold can mask true duplicates. To
   recover them, search for each unmatched window again in all regions that share enough signatures
   with another document. Deduplicate identical regions, then compare the window against earlier
   occurrences of its rarest shingles, in rounds of growing size, until it matches or none remain.

Every reported passage is verified. Only region selection is probabilistic: recall is about 98% at
the minimum length and similarity, and close to 100% for longer or more similar passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm import arrays
from flightmart.llm.claims import (
    Chunk,
    FirstClaims,
    distinct_texts,
    map_with_first_claims,
)
from flightmart.llm.compact_windows import (
    Shingles,
    compact_windows,
    interval_coverage,
    intersect_windows,
    build_shingles,
    sliding_jaccard,
)
from flightmart.llm.rare_shingles import PrefixFilter
from flightmart.llm.spans import remove_spans
from flightmart.llm.tasks import (
    arrow_schema,
    to_record_batch,
    materialise_and_clean_shuffle,
)
from flightmart.operators.joins import join_per_key
from flightmart.operators.sizing import BROADCAST_ROWS, get_shuffle_partitions

# Each round multiplies the number of postings compared with a window by roughly this factor.
_ROUND_GROWTH_FACTOR = 8

# Range join bin size: a window is only checked against matched runs that overlap its bin.
_SPAN_BYTES = 64

# Approximate number of shingle pairs compared at a time.
_BLOCK_SIZE = 1 << 15

_PROBE_KEY = ["shingle", "slot"]

_EXCERPTS_SCHEMA = (
    "source_id long, lane long, source_word long, has_candidate boolean, doc_id long, "
    "text_key long, start long, excerpt binary"
)
_PASSAGES_SCHEMA = (
    "doc_id long, text_key long, start long, end long, source_id long, source_start long, "
    "source_end long, similarity double, first_window long, last_window long"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds and MinHash LSH parameters for near-duplicate passage detection."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 6
    hashes_per_band: int = 2
    enough_bands: int = 2

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a passage needs at least one shingle, and a similarity above 0"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


@dataclass(frozen=True)
class _Signatures:
    """Band signatures: subsequences starting at chunk words `first` to `last` have signature `key`.

    `place` is the word offset within `text` of one of its min-hashes, used to align texts.
    """

    shingles: Shingles
    key: np.ndarray
    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray


def remove_near_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove `near_duplicate_passages` from each row of `docs`, returning the `remove_spans` schema.

    The earliest copy of a passage is kept. Rows excluded from the search keep their full text.
    """
    return remove_spans(docs, near_duplicate_passages(docs, config))


def near_duplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages in each full `text` that nearly duplicate one with a smaller `doc_id`.

    Returns `doc_id`, the byte range [`start`, `end`), and the same for the source. A passage is a
    run of windows of `min_words` words, trimmed of leading and trailing words missing from the
    source. `similarity` is the minimum over those windows. Each passage is reported once, with the
    earliest source found for it, but passages may overlap.

    Rows with a null `doc_id` or `text`, or with too few words, are skipped. Rows that share a
    `doc_id` are never each other's source, and `text_key` distinguishes their texts.
    """
    texts = distinct_texts(docs)
    excerpts = map_with_first_claims(
        texts,
        lambda chunk: _compute_signatures(chunk, config),
        lambda chunk, signatures, first_claims: _extract_excerpts(
            chunk, signatures, first_claims, config
        ),
        _EXCERPTS_SCHEMA,
    )
    digest = F.when(F.col("source_id").isNull(), F.unhex(F.sha2("excerpt", 256)))
    end = F.col("start") + F.length("excerpt")
    excerpts = materialise_and_clean_shuffle(
        excerpts.withColumns({"digest": digest, "end": end}), "excerpts"
    )
    # `lane` salts candidates by chunk: a source is read once per chunk, and hot keys are spread out.
    candidates = excerpts.where("source_id IS NOT NULL")
    sources = texts.selectExpr("doc_id AS source_id", "0L AS start", "text")
    passages = _verify_candidates(candidates, sources, "source_id", config)

    exact_duplicates, regions = _split_exact_duplicates(
        excerpts.where("source_id IS NULL")
    )
    for missed in _find_missed_passages(
        materialise_and_clean_shuffle(
            _with_resolved_ranges(regions, passages), "regions"
        ),
        config,
    ):
        passages = passages.unionByName(missed)
    passages = passages.drop("first_window", "last_window").unionByName(
        exact_duplicates
    )
    # Aggregate `source_id` separately so callers that only need the id avoid a sort.
    detail_cols = ["source_start", "source_end", "similarity"]
    earliest = passages.groupBy("doc_id", "text_key", "start", "end").agg(
        F.min("source_id").alias("source_id"),
        F.min(F.struct("source_id", *detail_cols)).alias("first"),
    )
    return earliest.withColumns(
        {name: F.col("first")[name] for name in detail_cols}
    ).drop("first")


def _split_exact_duplicates(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split regions into exact duplicates from earlier documents (as passages) and the rest."""
    earliest = regions.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    regions = regions.join(materialise_and_clean_shuffle(earliest, "digests"), "digest")
    duplicates = regions.where("source.doc_id < doc_id").selectExpr(
        "doc_id",
        "text_key",
        "start",
        "end",
        "source.doc_id AS source_id",
        "source.start AS source_start",
        "source.start + end - start AS source_end",
        "1D AS similarity",
    )
    return duplicates, regions.where("source.doc_id = doc_id").selectExpr(
        "xxhash64(doc_id, text_key, start) AS region",
        "doc_id",
        "text_key",
        "start",
        "end",
        "has_candidate",
        "excerpt AS text",
    )


def _with_resolved_ranges(regions: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a `settled` column with the byte ranges where each region's matched windows start."""
    runs = passages.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first_window", "last_window")).alias("runs")
    )
    region_runs = F.filter(
        "runs", lambda run: run["first_window"].between(F.col("start"), F.col("end"))
    )
    resolved = F.coalesce(region_runs, F.array())
    return regions.join(runs, ["doc_id", "text_key"], "left").select(
        "region",
        "doc_id",
        "text_key",
        "start",
        "has_candidate",
        "text",
        resolved.alias("settled"),
    )


def _find_missed_passages(
    regions: DataFrame, config: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield passages for unmatched windows, round by round. Each posting belongs to one round."""
    prefix_filter = PrefixFilter(config.shingle_words, config.width, config.similarity)
    probes, postings = prefix_filter.probes_and_holders(regions)
    join_keys = _PROBE_KEY
    hash_bucket = F.pmod(F.xxhash64("region", "word"), F.col("count"))
    postings = postings.select(
        *join_keys,
        F.struct("doc_id", "region", "word", "size").alias("holder"),
        F.floor(
            F.log(float(_ROUND_GROWTH_FACTOR), F.greatest(hash_bucket, F.lit(1)))
        ).alias("wave"),
    )
    postings = materialise_and_clean_shuffle(postings, "holders")
    posting_stats = postings.groupBy(*join_keys).agg(
        F.min("holder.doc_id").alias("earliest"),
        F.min("holder.size").alias("smallest"),
        F.max("wave").alias("last_wave"),
    )
    probes = materialise_and_clean_shuffle(
        probes.join(posting_stats, join_keys).where(
            "earliest < doc_id AND smallest <= most"
        ),
        "open",
    )
    sources = regions.selectExpr(
        "region AS source", "doc_id AS source_id", "start", "text"
    )
    region_texts = regions.selectExpr("region", "start AS base", "text")
    round_num = 0
    while not probes.isEmpty():
        pairs = materialise_and_clean_shuffle(
            _find_alignments(probes, postings.where(F.col("wave") == round_num)),
            "alignments",
        )
        probes = probes.where(F.col("last_wave") > round_num)
        round_num = round_num + 1
        if pairs.isEmpty():
            continue
        candidates = pairs.join(
            _prefilter_texts(region_texts, pairs, "region"), "region"
        ).withColumns(
            {
                "lane": F.pmod("region", get_shuffle_partitions(regions.sparkSession)),
                "source_word": F.expr("bigint(window + shift)"),
                "excerpt": F.expr("substring(text, start - base + 1, end - start)"),
            }
        )
        passages = _verify_candidates(
            candidates, _prefilter_texts(sources, pairs, "source"), "source", config
        )
        yield passages
        probes = materialise_and_clean_shuffle(
            _filter_unmatched_probes(probes, passages), "open"
        )


def _find_alignments(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the span of windows to compare for each `region`, `source` and word `shift`."""
    limits = probes.groupBy(*_PROBE_KEY).agg(
        F.max("doc_id").alias("latest"), F.max("most").alias("largest")
    )
    eligible_postings = join_per_key(postings, limits, _PROBE_KEY).where(
        "holder.doc_id < latest AND holder.size <= largest"
    )
    alignment = F.col("holder.region").alias("source"), F.expr(
        "holder.word - word AS shift"
    )
    return (
        probes.join(eligible_postings, _PROBE_KEY)
        .where("holder.doc_id < doc_id AND holder.size BETWEEN least AND most")
        .groupBy("doc_id", "text_key", "region", *alignment)
        .agg(
            *map(F.expr, ["min(window) window", "min(start) start", "max(end) AS end"])
        )
    )


def _prefilter_texts(texts: DataFrame, pairs: DataFrame, join_key: str) -> DataFrame:
    """Drop `texts` not referenced by `pairs` before a shuffle, if the keys fit in a broadcast."""
    referenced_keys = pairs.select(join_key).distinct()
    if referenced_keys.count() > BROADCAST_ROWS.of(texts.sparkSession):
        return texts
    return texts.join(F.broadcast(referenced_keys), join_key, "semi")


def _filter_unmatched_probes(probes: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the probes whose window is not covered by any passage."""
    first_bin, last_bin = (
        F.expr(f"{bound}_window div {_SPAN_BYTES}") for bound in ("first", "last")
    )
    runs = passages.withColumn(
        "stretch", F.explode(F.sequence(first_bin, last_bin))
    ).selectExpr("struct(doc_id, text_key, stretch, first_window, last_window) AS run")
    is_matched = F.expr(
        "doc_id = run.doc_id AND text_key = run.text_key "
        f"AND start div {_SPAN_BYTES} = run.stretch "
        "AND start BETWEEN run.first_window AND run.last_window"
    )
    return probes.join(runs, is_matched, "anti")


def _verify_candidates(
    candidates: DataFrame,
    sources: DataFrame,
    join_key: str,
    config: PassageSearchConfig,
) -> DataFrame:
    """Join `candidates` to `sources` and return the passages that meet the similarity threshold."""
    candidate = F.struct("doc_id", "text_key", "start", "source_word", "excerpt")
    per_source = candidates.groupBy(join_key, "lane").agg(
        F.collect_list(candidate).alias("asked")
    )
    pairs = per_source.join(sources, join_key).select(
        "source_id", "start", "text", "asked"
    )
    schema = arrow_schema(_PASSAGES_SCHEMA)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(_verify_batch(batch, config), schema) for batch in batches
        )

    return materialise_and_clean_shuffle(
        pairs.mapInArrow(verify, _PASSAGES_SCHEMA), "passages"
    )


def _compute_signatures(chunk: Chunk, config: PassageSearchConfig) -> _Signatures:
    shingles = build_shingles(chunk.data, chunk.offsets, config.shingle_words)
    windows_per_hash = compact_windows(
        shingles, config.width, config.bands * config.hashes_per_band
    )
    parts = []
    for band in range(config.bands):
        band_windows = windows_per_hash[band :: config.bands]
        windows, signature = intersect_windows(band_windows, shingles, config.width)
        parts.append(
            (signature + np.uint64(band), windows.centre, windows.first, windows.last)
        )
    key, centre, first, last = map(np.concatenate, zip(*parts))
    text_idx = np.searchsorted(shingles.bounds, centre, "right") - 1
    return _Signatures(
        shingles, key, text_idx, centre - shingles.bounds[text_idx], first, last
    )


def _extract_excerpts(
    chunk: Chunk,
    signatures: _Signatures,
    first_claims: FirstClaims,
    config: PassageSearchConfig,
) -> list:
    """Return the candidates, each with its source and aligned source word, followed by the regions.

    A region has no source. It shares signatures with other documents, either earlier or later.
    """
    shingles = signatures.shingles
    has_earlier_source = (
        first_claims.doc_id < chunk.doc_ids[signatures.text[first_claims.which]]
    )
    seen_idx = first_claims.which[has_earlier_source]
    source_id = first_claims.doc_id[has_earlier_source]
    shift = first_claims.place[has_earlier_source] - signatures.place[seen_idx]
    span_idx, low, high = _find_matching_spans(
        signatures, seen_idx, config, source_id, shift
    )
    _, region_low, region_high = _find_matching_spans(
        signatures, first_claims.which, config
    )
    candidate_regions = np.searchsorted(region_low, low, "right") - 1

    source_word = (
        low - shingles.bounds[signatures.text[seen_idx[span_idx]]] + shift[span_idx]
    )
    source_cols = (
        source_id[span_idx],
        np.full(len(span_idx), chunk.text_keys[0]),
        source_word,
    )
    null_padding = pa.nulls(len(region_low), pa.int64())
    low = np.append(low, region_low)
    high = np.append(high, region_high)
    text_idx = np.searchsorted(shingles.bounds, low, "right") - 1
    return [
        *(
            pa.concat_arrays([pa.array(column, pa.int64()), null_padding])
            for column in source_cols
        ),
        np.isin(np.arange(len(low)), len(span_idx) + candidate_regions),
        chunk.doc_ids[text_idx],
        chunk.text_keys[text_idx],
        shingles.starts[low] - chunk.offsets[text_idx],
        arrays.excerpts(chunk.data, shingles.starts[low], shingles.ends[high - 1]),
    ]


def _find_matching_spans(
    signatures: _Signatures,
    indices: np.ndarray,
    config: PassageSearchConfig,
    *group_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans where enough of the signatures at `indices` agree.

    Returns each span's representative position in `indices` and its word range [low, high).
    Overlapping spans within a text are merged unless they differ in any of `group_keys`.
    """
    shingles = signatures.shingles
    width = config.width
    text_idx, first, last = (
        signatures.text[indices],
        signatures.first[indices],
        signatures.last[indices],
    )
    cumulative_matches = arrays.sizes_to_offsets(
        interval_coverage(first, last, len(shingles.starts)) >= config.enough_bands
    )
    order = np.lexsort((first, *group_keys, text_idx))
    order = order[
        cumulative_matches[last[order] + 1] > cumulative_matches[first[order]]
    ]
    text_idx, first, last, *group_keys = (
        column[order] for column in (text_idx, first, last, *group_keys)
    )

    # Similar windows may be adjacent to those that collided, so pad each span before merging.
    low = np.maximum(first - width, shingles.bounds[text_idx])
    high = np.minimum(last + width + config.min_words, shingles.bounds[text_idx + 1])
    group_offset = np.cumsum(arrays.changes(text_idx, *group_keys)) << 32
    prev_max_end = np.maximum.accumulate(np.append(0, group_offset + high))[:-1]
    span_starts = np.flatnonzero(group_offset + low > prev_max_end)
    return order[span_starts], low[span_starts], np.maximum.reduceat(high, span_starts)


def _verify_batch(batch: pa.RecordBatch, config: PassageSearchConfig) -> list:
    """Compare each excerpt with its source over a sliding window and return the similar runs."""
    last_word_offset = config.shingle_words - 1
    *numeric_cols, excerpts = batch["asked"].flatten().flatten()
    doc_id, text_key, start, source_word = (
        column.to_numpy() for column in numeric_cols
    )
    source_row = batch["asked"].value_parent_indices().to_numpy()
    excerpt_shingles, excerpt_idx, excerpt_offsets = _shingle_distinct_texts(
        excerpts, config
    )
    source_shingles, source_idx, source_offsets = _shingle_distinct_texts(
        batch["text"], config
    )
    source_idx = source_idx[source_row]

    # An excerpt may extend past either end of its source.
    excerpt_first = excerpt_shingles.bounds[excerpt_idx] + np.maximum(-source_word, 0)
    source_first = source_shingles.bounds[source_idx] + np.maximum(source_word, 0)
    excerpt_end = excerpt_shingles.bounds[excerpt_idx + 1]
    source_end = source_shingles.bounds[source_idx + 1]
    sizes = (
        np.minimum(excerpt_end - excerpt_first, source_end - source_first)
        - last_word_offset
    )
    eligible_pairs = np.flatnonzero(sizes >= config.width)
    block_starts = np.flatnonzero(
        arrays.changes(np.cumsum(sizes[eligible_pairs]) // _BLOCK_SIZE)
    )
    parts = []
    for pairs in np.split(eligible_pairs, block_starts[1:]):
        excerpt_hashes = excerpt_shingles.hashes[
            arrays.concat_ranges(excerpt_first[pairs], sizes[pairs])
        ]
        source_hashes = source_shingles.hashes[
            arrays.concat_ranges(source_first[pairs], sizes[pairs])
        ]
        for pair_idx, *run in _find_similar_runs(
            excerpt_hashes, source_hashes, sizes[pairs], config
        ):
            parts.append((pairs[pair_idx], *run))
    pair, first, last, similarity, first_window, last_window = map(
        np.concatenate, zip(*parts)
    )

    excerpt_pos = excerpt_first[pair]
    source_pos = source_first[pair]
    excerpt_base = excerpt_offsets[pair] - start[pair]
    source_base = (source_offsets - batch["start"].to_numpy())[source_row[pair]]
    return [
        doc_id[pair],
        text_key[pair],
        excerpt_shingles.starts[excerpt_pos + first] - excerpt_base,
        excerpt_shingles.ends[excerpt_pos + last + last_word_offset] - excerpt_base,
        batch["source_id"].take(source_row[pair]),
        source_shingles.starts[source_pos + first] - source_base,
        source_shingles.ends[source_pos + last + last_word_offset] - source_base,
        similarity,
        excerpt_shingles.starts[excerpt_pos + first_window] - excerpt_base,
        excerpt_shingles.starts[excerpt_pos + last_window] - excerpt_base,
    ]


def _shingle_distinct_texts(
    texts: pa.Array, config: PassageSearchConfig
) -> tuple[Shingles, np.ndarray, np.ndarray]:
    """Return the shingles of the distinct texts, plus each text's index and byte offset in them."""
    encoded = texts.dictionary_encode()
    data, offsets = arrays.flatten_bytes(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    return (
        build_shingles(data, offsets, config.shingle_words),
        indices,
        offsets[indices],
    )


def _find_similar_runs(
    left: np.ndarray, right: np.ndarray, sizes: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of similar windows from concatenated, aligned pairs of `sizes` shingles each.

    A run consists of its pair index, first and last shared shingle, minimum similarity, and first
    and last window. Positions are relative to the start of the pair. An identical pair is one run.
    """
    width = config.width
    differs = np.logical_or.reduceat(left != right, arrays.sizes_to_offsets(sizes)[:-1])
    identical = np.flatnonzero(~differs)
    zeros = np.zeros(len(identical), np.int64)
    yield identical, zeros, sizes[identical] - 1, np.ones(len(identical)), zeros, sizes[
        identical
    ] - width
    if not differs.any():
        return

    is_remaining = np.repeat(differs, sizes)
    sizes = sizes * differs
    pair = np.repeat(np.arange(len(sizes)), sizes)
    position = arrays.concat_ranges(0, sizes)
    pair_salt = pair.view(np.uint64)
    similarity, is_matched = sliding_jaccard(
        left[is_remaining] + pair_salt, right[is_remaining] + pair_salt, width
    )
    similar = np.flatnonzero(
        (position + width <= sizes[pair]) & (similarity >= config.similarity)
    )
    run_starts = np.flatnonzero(
        arrays.changes(pair[similar], similar - np.arange(len(similar)))
    )
    first_window = similar[run_starts]
    last_window = np.maximum.reduceat(similar, run_starts)
    matched = np.flatnonzero(is_matched)
    first = matched[np.searchsorted(matched, first_window)]
    last = matched[np.searchsorted(matched, last_window + width) - 1]
    min_similarity = np.minimum.reduceat(similarity[similar], run_starts)
    yield pair[first], position[first], position[last], min_similarity, position[
        first_window
    ], position[last_window]

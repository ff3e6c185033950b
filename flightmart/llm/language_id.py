"""Compression-based language identification.

A sample of each language serves as a Zstandard raw-content dictionary. A text compresses best with
the dictionary whose words and syllables it shares, so the smallest compressed size determines the
predicted language. The prediction is rejected if the second smallest size is too close.
"""

import string
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.arrays import WHITE_SPACE
from flightmart.llm.tasks import (
    materialise_and_clean_shuffle,
    text_bytes,
    with_computed_columns,
)

UNDETERMINED = "und"

# The dictionaries are broadcast to every executor, and every text is compressed with each of them.
MAX_LANGUAGES = 500

# A long text soon matches itself instead of the dictionary, so compress it in independent blocks.
_BLOCK_BYTES = 4096
_EXCERPT_CHARS = 256
_COMPRESSION_LEVEL = 6

_LETTER = regex.compile(r"\p{L}")
_TO_SPACES = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, in descending order of language frequency."""

    dictionaries: Mapping[str, bytes]

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add a `language` column, predicted from each row's full `text` alone.

        `closest_language` compresses the text best, with ties going to the more frequent language.
        `margin`, from 0 to 1, is the relative size reduction over the second-best language, or over
        using no dictionary if there is only one language. Below `min_margin`, `language` is `und`.
        If the text is null or has no letters, or the model is empty, both are `und` and the margin
        is 0. All rows are returned, and existing columns with these names are overwritten.
        """
        languages = np.array([*self.dictionaries, UNDETERMINED], object)
        broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
            tuple(self.dictionaries.values())
        )

        def classify(texts: pa.Array) -> list:
            closest = np.full(len(texts), -1)
            margins = np.zeros(len(texts))
            compressors = _build_compressors(broadcast_dicts.value)
            for row, raw in enumerate(texts.to_pylist()):
                text = raw.decode(errors="replace")
                if broadcast_dicts.value and _LETTER.search(text):
                    sizes = _compressed_sizes(_normalise_text(text), compressors)
                    closest[row] = best = np.argmin(sizes[: len(broadcast_dicts.value)])
                    margins[row] = max(0, 1 - sizes.pop(best) / min(sizes))
            return [languages[closest], margins]

        output_ddl = "closest_language string, margin double"
        predictions = with_computed_columns(docs, text_bytes(), classify, output_ddl)
        accepted = F.when(F.col("margin") >= min_margin, F.col("closest_language"))
        return predictions.withColumn("language", accepted.otherwise(UNDETERMINED))


def fit_language_model(
    labelled_docs: DataFrame, sample_texts: int = 500
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns of `labelled_docs`.

    Each dictionary holds excerpts from up to `sample_texts` distinct texts. Both the texts and the
    excerpts are sampled by hash. Rows with a null `lang` or no letters are ignored; if no rows
    remain, the model is empty.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    texts = labelled_docs.where(is_valid).select(
        "lang", "text", F.xxhash64("text").alias("draw")
    )
    text_hashes = materialise_and_clean_shuffle(
        texts.select("lang", "draw").distinct(), "draws"
    )
    language_counts = (
        text_hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")

    # Spark applies the window group limit within each task before shuffling by language.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys = text_hashes.withColumn("place", rank).where(
        F.col("place") <= sample_texts
    )
    start = 1 + F.pmod("draw", F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1)))
    sampled = texts.join(F.broadcast(sample_keys), ["lang", "draw"]).select(
        "lang", "place", F.substring("text", start, F.lit(_EXCERPT_CHARS))
    )
    excerpts = defaultdict(list)
    for lang, _, excerpt in sorted(sampled.distinct().collect()):
        excerpts[lang].append(_normalise_text(excerpt))
    return LanguageModel({lang: b"".join(excerpts[lang]) for lang in languages})


def _normalise_text(text: str) -> bytes:
    """Lowercase the text, pad it with spaces, and remove digits and punctuation."""
    return (
        f" {text.lower()} ".encode()
        .translate(_TO_SPACES, _DIGITS_AND_PUNCTUATION)
        .replace(b"  ", b" ")
    )


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, plus a no-dictionary baseline for a single language."""
    compressors = []
    for content in dictionaries if len(dictionaries) > 1 else (*dictionaries, b""):
        # Allow short matches, so that a few words are enough to identify the language.
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_BLOCK_BYTES,
            dict_size=len(content),
            min_match=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    blocks = [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]

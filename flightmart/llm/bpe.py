"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the pair is a
guaranteed token boundary. The fragments between boundaries are encoded independently, vectorised
across the batch, and their ids are concatenated. No shuffle is required.

Token ids are stored in a binary column of little-endian uint32 values, the format training reads.
"""

from __future__ import annotations

import json
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import Split

from flightmart.llm.arrays import (
    WHITE_SPACE,
    to_binary_array,
    byte_lookup_table,
    flatten_bytes,
    sizes_to_offsets,
)
from flightmart.llm.merges import Merges
from flightmart.llm.tasks import text_bytes, with_computed_columns

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's built-in word regex, and a variant that excludes whitespace.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNSPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTERS = string.ascii_letters.encode()
_MARKS = b'!"#$%&()*,-./:;?'

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `ids`, the token ids of each full `text`, matching the `tokenizers` library's output.

    `tokenizer_file` is a driver-local path to a byte-level BPE in that library's JSON format.
    Special tokens are not added, but are recognised if they appear in the text. Null or empty
    text yields no ids. All rows are preserved, and an existing `ids` column is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer_definition(tokenizer_file)
    )
    return with_computed_columns(
        docs,
        text_bytes(),
        lambda texts: [_get_codec(definition.value).encode(texts)],
        "ids binary",
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `ids`, including special tokens.

    Null or empty ids yield an empty string, and out-of-vocabulary ids are skipped. All rows are
    preserved, and an existing `decoded` column is replaced.
    """
    definition = df.sparkSession.sparkContext.broadcast(
        _load_tokenizer_definition(tokenizer_file)
    )
    return with_computed_columns(
        df,
        F.col("ids"),
        lambda ids: [_get_codec(definition.value).decode(ids)],
        "decoded string",
    )


class Codec:
    """Batch encoder and decoder backed by one tokenizer's lookup tables."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        vocab_size = max([*vocab.values(), *added_tokens.values()]) + 1

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )
        alphabet = _bytes_to_unicode()
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1") for token in vocab
        }
        stripped_tokens = (
            token.removesuffix(word_suffix.encode()) for token in token_bytes.values()
        )
        self.joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for token in stripped_tokens for pair in zip(token, token[1:])
        }:
            self.joinable[pair] = True

        # Without a decoder, the output is the raw vocabulary tokens joined by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            i: token_bytes[t] if spec["decoder"] else t.encode()
            for t, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in added_tokens.items()}
        self._shown = pa.array(
            [id_to_bytes.get(i) for i in range(vocab_size + 1)], pa.binary()
        )

        special_tokens = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, special_tokens)) or rb"\A(?!)"
        )
        self._specials = pa.array(special_tokens, pa.large_binary())
        special_ids = np.array(
            [added_tokens[token.decode()] for token in special_tokens], ID_TYPE
        )
        self._special_ids = to_binary_array(
            special_ids, np.arange(len(special_tokens) + 1)
        )
        special_lead_bytes = bytes(token[0] for token in special_tokens)
        self._opens_word = ~byte_lookup_table(
            WHITE_SPACE + _MULTIBYTE_SPACE_LEAD_BYTES + special_lead_bytes
        )

        pattern = _word_pattern(spec)
        self._word_pattern = regex.compile(pattern)
        self._splitter = Split(tokenizers.Regex(pattern), "removed", invert=True)
        minimal_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(minimal_spec)
        ).normalizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's ids. Split at word boundaries and encode each distinct chunk once."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._chunk_cuts(data, offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        chunk_ids = self._encode_chunks(chunks.dictionary)
        return _concat_parts(
            chunk_ids.take(chunks.indices), np.searchsorted(boundaries, offsets)
        )

    def decode(self, packed_ids: pa.Array) -> list[str]:
        data, offsets = flatten_bytes(packed_ids)
        tokens = self._shown.take(np.minimum(data.view(ID_TYPE), len(self._shown) - 1))
        valid_prefix_counts = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_offsets = valid_prefix_counts[offsets // ID_TYPE.itemsize].astype(
            np.int32
        )
        tokens_per_text = pa.ListArray.from_arrays(token_offsets, tokens.drop_null())
        texts = pc.binary_join(tokens_per_text, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _chunk_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of guaranteed word boundaries.

        These fall before whitespace that precedes a word, before punctuation that follows a
        letter, and around special tokens.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        idx = np.flatnonzero(data[:-1] <= max(WHITE_SPACE + _MARKS))
        is_boundary[idx] = (
            byte_lookup_table(WHITE_SPACE)[data[idx]] & self._opens_word[data[idx + 1]]
        )
        is_boundary[idx] |= (
            byte_lookup_table(_MARKS)[data[idx]]
            & byte_lookup_table(_LETTERS)[data[idx - 1]]
        )
        is_boundary[offsets[1:] - 1] = (
            False  # the lookahead byte belongs to the next text
        )
        is_boundary[offsets] = True
        for start, end in zip(offsets[:-1], offsets[1:]):
            for special_match in self._special_pattern.finditer(data, start, end):
                is_boundary[special_match.start() : special_match.end()] = False
                is_boundary[list(special_match.span())] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        chunk_words = self._words_per_chunk(chunks)
        words = chunk_words.flatten().dictionary_encode()
        word_ids = self._encode_words(words.dictionary).take(words.indices)
        special_ids = self._special_ids.take(pc.index_in(chunks, self._specials))
        return pc.coalesce(
            special_ids, _concat_parts(word_ids, chunk_words.offsets.to_numpy())
        )

    def _words_per_chunk(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words.

        Most chunks are a single word (a space plus lowercase ASCII letters) and take a fast path.
        """
        is_simple = pc.match_substring_regex(chunks, "^ [a-z]+$").to_numpy(
            zero_copy_only=False
        )
        simple_chunks = chunks.filter(is_simple).cast(pa.string())
        complex_chunks = chunks.filter(~is_simple).to_numpy(zero_copy_only=False)
        if self._word_pattern.pattern == _UNSPACED_WORDS:
            simple_chunks = pc.ascii_ltrim_whitespace(simple_chunks)
        single_words = pa.ListArray.from_arrays(
            np.arange(len(simple_chunks) + 1, dtype=np.int32), simple_chunks
        )
        split_words = pa.array(
            map(self._words, complex_chunks),
            single_words.type,
            size=len(complex_chunks),
        )
        indices = (
            np.where(
                is_simple,
                np.cumsum(is_simple),
                len(simple_chunks) + np.cumsum(~is_simple),
            )
            - 1
        )
        return pa.concat_arrays([single_words, split_words]).take(indices)

    def _words(self, chunk: bytes) -> list[str]:
        text = chunk.decode(errors="replace")
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if text.strip().isprintable():
            return self._word_pattern.findall(text)
        # Whether a recently added character is a letter depends on the Unicode version, so fall
        # back to the library's own, slower pre-tokenizer.
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Split words at forced boundaries, apply merges per fragment, and concatenate the ids."""
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, fragment_offsets = self._merges.apply(symbols, boundaries)
        return to_binary_array(
            ids.astype(ID_TYPE), fragment_offsets[np.searchsorted(boundaries, offsets)]
        )


@lru_cache(maxsize=2)
def _get_codec(definition: str) -> Codec:
    """Return a cached codec, so lookup tables are built once per worker rather than per task."""
    return Codec(definition)


def _load_tokenizer_definition(tokenizer_file: str) -> str:
    """Read the tokenizer JSON, raising ValueError if it uses any unsupported feature."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(definition)
    model, decoder = spec["model"], spec["decoder"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_supported = model["type"] == "BPE" and (
        not decoder or decoder["type"] == "ByteLevel"
    )
    if (
        not is_supported
        or any(options)
        or not _word_pattern(spec)
        or not _is_chunk_safe(spec["normalizer"])
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition


def _word_pattern(spec: dict) -> str | None:
    match spec["pre_tokenizer"]:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return _BYTE_LEVEL_WORDS
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        } if (
            pattern == _UNSPACED_WORDS
        ):
            return pattern
    return None


def _is_chunk_safe(normalizer: dict | None) -> bool:
    """Return whether normalising per chunk yields the same words as normalising the full text."""
    match normalizer:
        case None | {"type": "NFC" | "NFD" | "Lowercase"}:
            return True
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
        case {"normalizers": steps}:
            return all(map(_is_chunk_safe, steps))
    return False


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    replacement_chars = map(chr, range(0x100, 0x200))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(replacement_chars)
        for c in characters
    ]


def _concat_parts(parts: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive boundaries."""
    data, offsets = flatten_bytes(parts)
    return to_binary_array(data, offsets[boundaries])

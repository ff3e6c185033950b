"""Lazily computed statistics for a single text."""

import string
from collections import Counter
from functools import cached_property

from flightmart.llm.arrays import WHITE_SPACE

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PUNCTUATION = string.punctuation.encode()
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

# Excluding UTF-8 continuation bytes turns a byte count into a code point count.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextProfile:
    """Statistics for a full UTF-8 text. Words are delimited by ASCII whitespace."""

    def __init__(self, text: bytes):
        self._text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self._text.split()

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        return Counter(self.words)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self._text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self._text) - self._count_of(WHITE_SPACE + _UTF8_CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self._count_of(SYMBOLS)

    @property
    def n_capitals(self) -> int:
        return self._count_of(_CAPITALS)

    @property
    def n_digits(self) -> int:
        return self._count_of(_DIGITS)

    @property
    def n_punctuation(self) -> int:
        return self._count_of(_PUNCTUATION)

    @property
    def n_lettered_words(self) -> int:
        """Number of words containing a character other than digits and punctuation."""
        return len(self._text.translate(None, _DIGITS + _PUNCTUATION).split())

    @property
    def n_top_word(self) -> int:
        """Number of occurrences of the most frequent word."""
        return max(self.word_counts.values(), default=0)

    @property
    def n_sentence_lines(self) -> int:
        """Number of lines ending in terminal punctuation."""
        return sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in self.lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts = Counter(ngrams)
        n_covered = 0
        covered_end = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
        return n_covered

    def _count_of(self, members: bytes) -> int:
        return len(self._text) - len(self._text.translate(None, members))

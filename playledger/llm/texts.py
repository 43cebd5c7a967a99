"""Vectorised tokenisation and character utilities for blocks of UTF-8 texts."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from playledger.llm.arrays import Ragged
from playledger.llm.hashing import hash_spans

# Process characters in chunks to keep intermediate arrays small regardless of text length.
CHARACTERS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Words:
    """Start and stop offsets of words in ``texts``. ``bounds`` indexes each text's first word."""

    texts: Ragged
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray) -> Self:
        """Tokenise ``texts`` into maximal runs of bytes for which ``word_mask`` is true."""
        word_before = np.append(False, word_mask)
        word_after = np.append(word_mask, False)
        is_boundary = word_before != word_after
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(is_boundary & word_after)
        stops = np.flatnonzero(is_boundary & word_before)
        return cls(texts, starts, stops, np.searchsorted(starts, texts.bounds))

    @classmethod
    def between_spaces(cls, texts: Ragged) -> Self:
        """Tokenise ``texts`` on ASCII whitespace."""
        return cls.of(texts, ~is_space(texts.values))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.stops), self.bounds
        )


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, preserving byte offsets."""
    return Ragged(
        texts.values + in_ascii_range(texts.values, "A", "Z") * np.uint8(32),
        texts.bounds,
    )


def code_points(texts: Ragged) -> Ragged:
    """Decode each text into Unicode code points, replacing invalid UTF-8 with U+FFFD."""
    decoded = [texts[i].tobytes().decode(errors="replace") for i in range(len(texts))]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return Ragged.with_lengths(values, np.array([len(text) for text in decoded]))


class CharacterTable:
    """A lookup table that memoises a function from characters to positive integers."""

    def __init__(self, encode_char: Callable[[str], int], dtype: type) -> None:
        self._number_of = encode_char
        self._numbers = np.zeros(sys.maxunicode + 1, dtype)

    def __call__(self, characters: Ragged) -> Ragged:
        encoded = np.empty(len(characters.values), self._numbers.dtype)
        for offset in range(0, len(encoded), CHARACTERS_PER_CHUNK):
            chunk = slice(offset, offset + CHARACTERS_PER_CHUNK)
            encoded[chunk] = self._look_up(characters.values[chunk])
        return Ragged(encoded, characters.bounds)

    def _look_up(self, codes: np.ndarray) -> np.ndarray:
        encoded = self._numbers.take(codes)
        if encoded.all():
            return encoded
        for code in np.unique(codes[encoded == 0]):
            self._numbers[code] = self._number_of(chr(code))
        return self._numbers.take(codes)

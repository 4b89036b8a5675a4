"""Vectorized word splitting that stores words as offset arrays to avoid creating a Python object per word."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(*parts: np.ndarray | np.uint64) -> np.ndarray:
    """Combine uint64 arrays into element-wise hashes. The high bits are the best distributed."""
    state = np.uint64(0)
    for part in parts:
        state = (state ^ (state >> np.uint64(29)) ^ part) * _GOLDEN_RATIO
    return state


def read_uint64_at(
    data: bytes, offsets: np.ndarray, byte_counts: np.ndarray | int
) -> np.ndarray:
    """Read ``byte_counts`` bytes (at most 8) at each offset as a uint64. Each offset must have 8 readable bytes."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]
        & _LOW_BYTE_MASKS[np.clip(byte_counts, 0, 8)]
    )


class WordBatch:
    """The lowercased words of a batch of UTF-8 texts, indexed consecutively from 0 across all texts.

    Text ``t`` has ``counts[t]`` words, starting at index ``firsts[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(self._data, np.uint8) != 0x20
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.firsts = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of up to ``n_bytes`` bytes (at most 8), packed into a uint64."""
        return read_uint64_at(
            self._data, self._starts, np.minimum(self.lengths, n_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last 8 bytes. Collisions are possible."""
        hashes = self.beginnings(8)
        long_words = np.flatnonzero(self.lengths > 8)
        suffixes = read_uint64_at(
            self._data, self._starts[long_words] + self.lengths[long_words] - 8, 8
        )
        hashes[long_words] = combine_hashes(
            hashes[long_words], suffixes, self.lengths[long_words].astype(np.uint64)
        )
        return hashes

    def phrase(self, first_word: int, n_words: int) -> bytes:
        """Return ``n_words`` consecutive words from index ``first_word``, joined by single spaces."""
        last_word = first_word + n_words - 1
        return b" ".join(
            self._data[
                self._starts[first_word] : self._starts[last_word]
                + self.lengths[last_word]
            ].split()
        )

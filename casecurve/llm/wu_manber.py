"""Wu-Manber (1994) multi-pattern search, applied to words instead of characters."""

from collections.abc import Iterator, Sequence

import numpy as np

from casecurve.llm.words import WordBatch, combine_hashes

MAX_BLOCK_WORDS = 3

# Each segment of this many words has its own cursor. Cursors advance in lockstep so that each step is vectorized.
_SEGMENT_WORDS = 256
_SLOTS_PER_PATTERN = 16

# An n-gram shared by at least this many passages, such as benchmark instructions, is verified only once per worker.
_COMMON_THRESHOLD = 16


class ShiftTable:
    """Shift and hash tables for patterns of the same ``length``, located at ``starts`` in an array of word hashes.

    A block is a short run of consecutive words. ``_shifts`` maps a block's hash to how far a window ending in that
    block can advance without missing a match. Patterns are bucketed by the hash of their last block and sorted within
    each bucket by the hash of the preceding words.
    """

    def __init__(self, word_hashes: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block
        self._bits = max(16, (len(starts) * _SLOTS_PER_PATTERN).bit_length())
        self._shifts = np.full(
            2**self._bits, self._last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(word_hashes, starts + offset)] = (
                self._last_block - offset
            )
        keys = self._bucket_keys(word_hashes, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = starts[order]

    def stops(self, word_hashes: np.ndarray) -> np.ndarray:
        """Scan the words and return the visited window positions with a shift of zero, which may be matches."""
        n_windows = len(word_hashes) - self.length + 1
        cursors = np.arange(0, n_windows, _SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + _SEGMENT_WORDS, n_windows)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(word_hashes, cursors + self._last_block)]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(positions)

    def candidates(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate match position with the start indices of the patterns to verify there."""
        positions = self.stops(word_hashes)
        keys = self._bucket_keys(word_hashes, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, side="right")
        for i in np.flatnonzero(bucket_starts < bucket_ends):
            yield positions[i], self._starts[bucket_starts[i] : bucket_ends[i]]

    def _slots(self, word_hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return combine_hashes(
            *(word_hashes[block_starts + i] for i in range(self._block))
        ) >> np.uint64(64 - self._bits)

    def _bucket_keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix = self._slots(word_hashes, starts + self._last_block)
        prefix = combine_hashes(
            *(word_hashes[starts + i] for i in range(self._last_block))
        )
        return suffix << np.uint64(64 - self._bits) | prefix >> np.uint64(self._bits)


class WindowMatcher:
    """Matches every n-gram of ``window_size`` words from ``passages``. Shorter passages are matched in full.

    Each pattern length has its own table, so that one short passage does not reduce the shifts for all other patterns.
    """

    def __init__(
        self, names: Sequence[str], passages: Sequence[bytes], window_size: int
    ):
        self._names = names
        self._words = WordBatch(passages)
        self._common: dict[bytes, set[str]] = {}
        passage_indices = self._words.text_of
        lengths = np.minimum(self._words.counts, window_size)[passage_indices]
        fits_in_passage = (
            np.arange(len(self._words)) + lengths
            <= self._words.firsts[passage_indices + 1]
        )
        word_hashes = self._words.hashes()
        self._tables = [
            ShiftTable(
                word_hashes,
                np.flatnonzero(fits_in_passage & (lengths == length)),
                length,
            )
            for length in np.unique(lengths).tolist()
        ]

    def search(self, texts: Sequence[bytes]) -> list[tuple[int, np.ndarray, list[str]]]:
        """Return each text's word count, matched word positions and matched passage names."""
        words = WordBatch(texts)
        word_hashes = words.hashes()
        is_matched = np.zeros(len(words), bool)
        matches = [set() for _ in texts]
        names_by_phrase: dict[bytes, set[str]] = {}
        for table in self._tables:
            for start, pattern_starts in table.candidates(word_hashes):
                text_index = words.text_of[start]
                end = start + table.length
                if end > words.firsts[text_index + 1]:
                    continue
                phrase = words.phrase(start, table.length)
                if phrase not in names_by_phrase:
                    names_by_phrase[phrase] = self._confirm(
                        phrase, pattern_starts, table.length
                    )
                if names_by_phrase[phrase]:
                    is_matched[start:end] = True
                    matches[text_index].add(phrase)
        return [
            (
                count,
                np.flatnonzero(is_matched[offset : offset + count]),
                sorted(set().union(*map(names_by_phrase.get, phrases))),
            )
            for offset, count, phrases in zip(
                words.firsts[:-1].tolist(), words.counts.tolist(), matches, strict=True
            )
        ]

    def _confirm(
        self, phrase: bytes, pattern_starts: np.ndarray, length: int
    ) -> set[str]:
        """Return the passage names of the candidate patterns that match ``phrase`` byte for byte."""
        if phrase in self._common:
            return self._common[phrase]
        matching_starts = [
            start
            for start in pattern_starts
            if self._words.phrase(start, length) == phrase
        ]
        names = {self._names[self._words.text_of[start]] for start in matching_starts}
        if len(matching_starts) >= _COMMON_THRESHOLD:
            self._common[phrase] = names
        return names

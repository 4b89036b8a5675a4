"""Longest common subsequence (LCS) of two sequences of lines."""

from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np

_MAX_CACHED_MASKS = 256


def find_lcs_positions(
    lines: Sequence[Hashable], other_lines: Sequence[Hashable]
) -> list[int]:
    """Return the ascending positions in ``lines`` of one longest common subsequence with ``other_lines``.

    Lines found on only one side cannot match and are filtered out first. Memory is linear in the number of lines.
    """
    line_ids = {
        line: line_id for line_id, line in enumerate(set(lines) & set(other_lines))
    }
    positions = [position for position, line in enumerate(lines) if line in line_ids]
    left, right = (
        [line_ids[line] for line in sequence if line in line_ids]
        for sequence in (lines, other_lines)
    )
    return [positions[index] for index in _hirschberg_align(left, right, 0)]


def _hirschberg_align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    """Run Hirschberg's algorithm: halve ``left``, find the optimal split of ``right`` and recurse on both halves."""
    if left == right or len(left) == 1 and left[0] in right:
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and right:
        middle = len(left) // 2
        lengths = (
            _lcs_lengths(left[:middle], right)
            + _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
        )
        split_index = int(np.argmax(lengths))
        yield from _hirschberg_align(left[:middle], right[:split_index], offset)
        yield from _hirschberg_align(
            left[middle:], right[split_index:], offset + middle
        )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``, storing each DP row as an integer bit vector."""
    symbols = np.array(right)

    @lru_cache(_MAX_CACHED_MASKS)
    def get_match_mask(symbol: int) -> int:
        return int.from_bytes(
            np.packbits(symbols == symbol, bitorder="little").tobytes(), "little"
        )

    row = full_mask = (1 << len(right)) - 1
    for symbol in left:
        matched = row & get_match_mask(symbol)
        row = (row + matched | row - matched) & full_mask
    increments = np.frombuffer(
        (row ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.cumsum(
            np.unpackbits(increments, count=len(right), bitorder="little"),
            dtype=np.int64,
        ),
    )

"""Bloom filter pruning to avoid shuffling rows that cannot match.

Corrections and resends affect a small fraction of a table, but still too many keys to broadcast. A Bloom filter of
those keys can be broadcast. It has no false negatives, so an exact join or aggregation of the rows that pass it
misses no matches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecurve.scratch import materialize, staged

# Caps the filter at 32 MB. Beyond 16 million keys the size stays fixed and the false positive rate rises.
MAX_BLOCKS = 2**18

_BLOCK_WORDS, _BLOCK_KEYS, _KEY_BITS = 16, 64, 4
_DIGEST_BITS = 40


def key_digest(keys: Sequence[Column | str]) -> Column:
    """Return a truncated hash of the keys as ``_digest``. Equal keys have equal digests if their types match."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _DIGEST_BITS).alias("_digest")


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter stored in at most ``n_blocks`` rows. Each key sets a few bits in one word of one block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, digests: DataFrame, count: int) -> Self:
        """Build a filter sized for ``count`` keys from a DataFrame with a ``key_digest`` column."""
        n_blocks = min(count // _BLOCK_KEYS + 1, MAX_BLOCKS)
        words_sql = ", ".join(
            f"bit_or(if(_word = {word}, _bits, 0))" for word in range(_BLOCK_WORDS)
        )
        return cls(
            _with_bloom_positions(digests, n_blocks)
            .groupBy("_block")
            .agg(F.expr(f"array({words_sql}) AS _words")),
            n_blocks,
        )

    def stored(self) -> "KeyFilter":
        """Return a materialized copy of this filter for reuse across jobs."""
        return KeyFilter(materialize(self.blocks), self.n_blocks)

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Neither is shuffled."""
        with_positions = _with_bloom_positions(
            rows.select("*", key_digest(keys)), self.n_blocks
        )
        joined = with_positions.join(F.broadcast(self.blocks), "_block", "left")
        might_contain = F.expr("(coalesce(_words[_word], 0) & _bits) = _bits")
        return joined.filter(might_contain).select(*rows.columns), joined.filter(
            ~might_contain
        ).select(*rows.columns)


@contextmanager
def repeats_combined(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield ``rows`` with ``combine`` applied to possible duplicates. The result is valid within the ``with`` block.

    ``combine`` must leave rows with unique keys unchanged. Rows that bypass it have only their digest shuffled, so
    they keep their file order. The input is scanned three times.
    """
    with staged(
        rows.groupBy(key_digest(keys)).count().filter("count > 1").drop("count")
    ) as duplicate_digests:
        candidates, unique_rows = KeyFilter.of(
            duplicate_digests, duplicate_digests.count()
        ).split(rows, keys)
        combined = combine(candidates)
        yield unique_rows.select(*combined.columns).union(combined)


def _with_bloom_positions(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Add each digest's Bloom filter position: the ``_block`` index, ``_word`` index and ``_bits`` mask."""
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(_mixed, {6 * bit}) & 63))")
        for bit in range(_KEY_BITS)
    )
    positions = {
        "_block": F.col("_digest") % n_blocks,
        "_word": F.pmod(
            F.shiftright("_mixed", 6 * _KEY_BITS), F.lit(_BLOCK_WORDS)
        ).cast("int"),
        "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks),
    }
    return rows.withColumn("_mixed", F.xxhash64("_digest")).withColumns(positions)

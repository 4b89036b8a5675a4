"""Equi-joins that handle null keys, data skew and high fan-out.

Every input table grows with the number of locations, so none of these joins broadcasts a side of unknown size.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from casecurve.operators.key_filter import KeyFilter, key_digest
from casecurve.scratch import materialize_with_count, materialize_with_metrics
from casecurve.session import get_shuffle_partitions

SALT_COLUMN = "_salt"
MATCHES_PER_SALT = 1_000
BROADCAST_BYTES = 64 * 2**20

# Per-row and per-field overhead in a join's hash table, excluding the bytes of strings and nested values.
_ROW_BYTES, _FIELD_BYTES = 32, 24
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size, with few rows per key, that can be joined to skewed data."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame) -> Self:
        """Build a lookup by measuring ``rows``, which should be materialized or otherwise cheap to recompute."""
        return cls(rows, *rows.agg(*_size_aggregates(rows)).first())

    @classmethod
    def of_parts(cls, rows: DataFrame, sizes: Collection[Sequence[int]]) -> Self:
        """Build a lookup from ``rows`` whose parts were already measured with ``size_columns``."""
        return cls(
            rows, sum(count for count, _ in sizes), sum(n_bytes for _, n_bytes in sizes)
        )

    @classmethod
    def store(cls, rows: DataFrame) -> Self:
        """Materialize ``rows`` to shared scratch storage, collecting size metrics during the write."""
        materialized, size_metrics = materialize_with_metrics(
            rows, *_size_aggregates(rows)
        )
        return cls(materialized, *size_metrics)

    @staticmethod
    def size_columns(rows: DataFrame) -> tuple[Column, Column]:
        """Return the row count and byte size aggregates for ``rows``, to include in an existing aggregation."""
        return _size_aggregates(rows)

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy of this lookup with its columns renamed to ``names``."""
        return Lookup(self.rows.toDF(*names), self.count, self.n_bytes)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to this table, broadcasting it to avoid a shuffle if small and using ``skew_join`` if not."""
        if self.is_small:
            return _join_null_safe(rows, F.broadcast(self.rows), keys, how)
        return skew_join(rows, self.rows, keys, how, spread_by)

    def sift(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Semi- or anti-join ``rows`` read directly from files, shuffling only the likely matches."""
        if self.is_small:
            return self.join(rows, keys, how)
        candidates, unmatched = self.screen(rows, keys)
        joined = self.join(candidates, keys, how)
        return unmatched.union(joined) if how == "anti" else joined

    def screen(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches with a Bloom filter. Neither is shuffled."""
        digests = self.rows.select(
            key_digest([F.col(key).try_cast(rows.schema[key].dataType) for key in keys])
        )
        return KeyFilter.of(digests, self.count).stored().split(rows, keys)

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the matched and unmatched ``rows``, using ``sift`` for the semi and anti joins."""
        return self.sift(rows, keys, "semi"), self.sift(rows, keys, "anti")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a null-safe ``rows.join(lookup, keys, how)`` that salts hot keys. ``how`` is left, inner, semi or anti.

    Key frequencies are counted first, and each hot key is spread across tasks in proportion to its row count. Adaptive
    query execution (AQE) detects skew by compressed size, so it would miss a row duplicated millions of times.

    The salt is a hash of the ``spread_by`` columns or, if none are given, of the row position. Positions are
    deterministic across task retries only for rows read directly from files.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS_PER_TASK * num_partitions)).alias(
        "_slot"
    )
    hot_buckets, n_hot = materialize_with_count(
        _find_hot_buckets(rows, bucket, shares=2 * num_partitions)
    )
    if not n_hot:
        return _join_null_safe(rows, lookup.hint("merge"), keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salts = (
            df.select("*", bucket)
            .join(F.broadcast(hot_buckets), "_slot", "left")
            .fillna({"_salts": 1})
        )
        return with_salts.withColumn(SALT_COLUMN, salt).drop("_slot", "_salts")

    row_hash = (
        F.xxhash64(*spread_by)
        if spread_by
        else F.xxhash64(F.monotonically_increasing_id())
    )
    salted_rows = add_salt(rows, F.pmod(row_hash, "_salts"))
    # Align the key types, since equal values of different types would hash to different buckets.
    cast_lookup = lookup.withColumns(
        {key: F.col(key).cast(dict(rows.dtypes)[key]) for key in keys}
    )
    replicated_lookup = add_salt(
        cast_lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return _join_null_safe(
        salted_rows, replicated_lookup.hint("merge"), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def _size_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    """Return aggregates for the row count and the estimated broadcast size of ``rows`` in bytes."""
    byte_lengths = (
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    )
    overhead = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("bigint")
    return F.count("*"), F.zeroifnull(F.sum(sum(byte_lengths, overhead)))


def _find_hot_buckets(rows: DataFrame, bucket: Column, shares: int) -> DataFrame:
    """Return the hash buckets holding more than ``1 / shares`` of the rows, with the number of salts each needs.

    The result has fewer than ``shares`` rows regardless of data size.
    """
    counts = rows.groupBy(bucket).count()
    total = counts.select(F.sum("count")).scalar()
    return counts.select(
        "_slot", F.ceil(F.col("count") / total * shares).alias("_salts")
    ).filter("_salts > 1")


def join_dimension(
    series: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``series``, with at most one row per key and day, to a ``dimension`` with one row per key.

    A shuffle hash join partitions both sides by the keys. Windows before or after the join need that shuffle anyway,
    and the plan is the same at any data size. Without the hint, Spark may broadcast a highly compressed series
    and then run all downstream work in the dimension's single partition.
    """
    return series.join(dimension.hint("shuffle_hash"), list(keys), how)


def salted_join(
    series: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    partners_per_salt: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Join ``series`` to ``matches``, which may have any number of rows per key.

    AQE detects skew in a join's input but not in its output, so high fan-out keys are salted explicitly:
    their matches are distributed across salts, and their series is replicated once per salt. The result keeps
    ``SALT_COLUMN``; a window that includes it in its partition keys needs no further shuffle.
    """
    hot_keys = (
        matches.groupBy(*keys)
        .agg(F.ceil(F.count("*") / partners_per_salt).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = join_hot_keys(matches, hot_keys, keys, "left").withColumn(
        SALT_COLUMN, F.pmod(F.hash(*matches.columns), n_salts)
    )
    replicated = series.join(hot_keys, list(keys), "left").withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_dimension(
        replicated.drop("_salts"), salted.drop("_salts"), [*keys, SALT_COLUMN]
    )


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to an aggregated ``lookup``.

    Spark broadcasts the lookup if it is small enough. Otherwise AQE splits the skewed partition, but only if both
    sides come directly from a shuffle. A lookup that was just grouped by the keys would skip its shuffle and
    pin the hot key to one task, so it is rebalanced first.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def anti_join_null_safe(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``excluded``, using null-safe equality. Duplicates are kept."""
    return _join_null_safe(rows, excluded.select(*keys), keys, "anti")


def filter_raw_rows_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``rows`` read directly from files with a null-safe ``semi`` or ``anti`` join against ``keys_df``.

    ``keys_df`` is measured before the join, so it should be materialized.
    """
    return Lookup.measure(keys_df.select(*keys)).sift(rows, keys, how)


def find_new_distinct_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``existing``, using null-safe equality.

    ``subtract`` would join first and shuffle every duplicate of a hot row. This deduplicates before the shuffle.
    """
    combined = rows.withColumn("_seen", F.lit(False)).unionByName(
        existing.withColumn("_seen", F.lit(True))
    )
    return (
        combined.groupBy(*rows.columns)
        .agg(F.bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )


def _join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

"""Pack daily time series into eight-day blocks to reduce shuffle volume.

A window over raw rows needs two shuffles: one by key and date, which pre-aggregates hot keys, and one by key alone.
Most of the shuffled data is the key, repeated for every day. A block stores the key once per eight days, leaving
an eighth as many rows to hash and sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.columns import quote_columns
from casecurve.sizing import repartition_by_size

# Offset of each day within a block.
BLOCK_DAY_OFFSETS = range(8)


def pack_days(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], agg_func: str = "sum"
) -> DataFrame:
    """Aggregate ``columns`` by ``keys`` and ``report_date``, packed into one row per ``keys`` and ``block_start``.

    Each column becomes an array with one element per day. ``reported`` is a bitmask of the days that had a row.
    """

    def build_array_sql(column: str) -> str:
        day_exprs = (
            f"{agg_func}(if(_day = {day}, {quote_columns(column)}, NULL))"
            for day in BLOCK_DAY_OFFSETS
        )
        return f"array({', '.join(day_exprs)}) AS {quote_columns(column)}"

    return (
        df.withColumn(
            "_day", F.expr(f"pmod(unix_date(report_date), {len(BLOCK_DAY_OFFSETS)})")
        )
        .groupBy(*keys, F.date_sub("report_date", "_day").alias("block_start"))
        .agg(
            F.expr("bit_or(shiftleft(1, _day)) AS reported"),
            *(F.expr(build_array_sql(column)) for column in columns),
        )
    )


def unpack_days(
    blocks: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode blocks into one row per ``keys`` and reported ``report_date``, with that day's ``columns`` values."""
    return (
        blocks.withColumn(
            "_day", F.expr(f"explode(sequence(0, {BLOCK_DAY_OFFSETS[-1]}))")
        )
        .filter("getbit(reported, _day) = 1")
        .select(
            *keys,
            F.date_add("block_start", "_day").alias("report_date"),
            *(F.get(column, "_day").alias(column) for column in columns),
        )
    )


def build_daily_series(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], agg_func: str = "sum"
) -> DataFrame:
    """Aggregate ``columns`` by ``keys`` and non-null ``report_date``, partitioned by key and sorted by key and date.

    Downstream windows, joins and aggregations on the keys need no further shuffle, and their input is already sorted.
    """
    blocks = repartition_by_size(pack_days(df, keys, columns, agg_func), keys)
    return unpack_days(blocks.sortWithinPartitions(*keys, "block_start"), keys, columns)

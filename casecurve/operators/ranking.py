"""Order statistics for groups that are too large for one task.

A window partitioned by state or area processes the whole group in one task. These operators split each group
into ordered ranges, compute within each range, and exchange only one count per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecurve.operators.joins import join_dimension
from casecurve.scratch import materialize
from casecurve.sizing import repartition_by_size

# Each band covers 2 ** BAND_BITS consecutive integers.
BAND_BITS = 14


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``columns`` of the maximum row per key, comparing left to right with nulls lowest.

    Uses an aggregate instead of a window, so each task shuffles only one row per key, even for hot keys.
    Any extra ``aggregates`` are computed in the same aggregation.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*columns)).alias("_greatest"), *aggregates
    )
    return grouped.select(
        *("_greatest.*" if name == "_greatest" else name for name in grouped.columns)
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *, many_groups: bool = False
) -> DataFrame:
    """Rank each distinct non-null integer in ``value_col`` within its group. Group ``keys`` must not be null.

    Returns the keys, the value, and the number of rows in the group that are ``below``, ``equal`` to and
    ``above`` it. Exact ranks and quantiles can be derived from these counts.

    By default, equal values are pre-aggregated before the shuffle, which shrinks hot groups. Set ``many_groups`` when
    no group holds a large fraction of the rows: pre-aggregation would then keep a count for nearly every row, so the
    bands are sorted in size-bounded partitions instead.
    """
    is_not_null = F.col(value_col).isNotNull()
    # A nullable _piece would get an inferred filter in one of its two plan branches, preventing exchange reuse.
    band = F.zeroifnull(F.shiftright(F.col(value_col).cast("bigint"), BAND_BITS)).alias(
        "_piece"
    )
    if many_groups:
        bands = repartition_by_size(
            df.filter(is_not_null).select(*keys, value_col, band), [*keys, "_piece"]
        )
        # Unlike a literal 1, this weight makes both plan branches read the same columns, so they reuse one exchange.
        ranked = _merge_ties(
            _count_preceding(bands, keys, [value_col], is_not_null.cast("int")),
            keys,
            value_col,
        )
    else:
        counts = (
            df.filter(is_not_null)
            .groupBy(*keys, value_col)
            .agg(F.count("*").alias("equal"))
        )
        ranked = _count_preceding(
            counts.select("*", band), keys, [value_col], F.col("equal")
        )
    above = F.col("_group_size") - F.col("_preceding") - F.col("equal")
    return ranked.select(
        *keys,
        value_col,
        F.col("_preceding").alias("below"),
        "equal",
        above.alias("above"),
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, breaking ties arbitrarily. Group ``keys`` must not be null."""
    ranked = _count_preceding(
        assign_range_partitions(df, [*keys, *order_by]), keys, order_by, F.lit(1)
    )
    return ranked.select(*df.columns, (F.col("_preceding") + 1).alias(output_col))


def assign_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into roughly task-sized partitions and add the partition ID as ``_piece``."""
    # Range boundaries are sampled and can change on recomputation, so materialize before the result is used twice.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_piece", F.spark_partition_id())
    )


def _count_preceding(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the total ``weight`` of the group's earlier rows (``_preceding``) and of all its rows (``_group_size``).

    ``_piece`` must be non-decreasing in ``order_by``.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys).orderBy("_piece")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*keys, "_piece")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_piece",
            F.zeroifnull(
                F.sum("_size").over(group_window.rowsBetween(*preceding_frame))
            ).alias("_offset"),
            F.sum("_size").over(full_group_window).alias("_group_size"),
        )
    )
    local_window = (
        Window.partitionBy(*keys, "_piece")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    # Apply the window first so that the join reuses its partitioning and shuffles only the offsets.
    locally_ranked = df.withColumn(
        "_preceding", F.zeroifnull(F.sum(weight).over(local_window))
    )
    return join_dimension(locally_ranked, offsets, [*keys, "_piece"]).withColumn(
        "_preceding", F.col("_offset") + F.col("_preceding")
    )


def _merge_ties(ranked: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collapse individually ranked rows to one per value, with its ``equal`` and ``_preceding`` row counts."""
    window = Window.partitionBy(*keys, "_piece").orderBy(value_col)
    tie_index = (F.row_number().over(window) - F.rank().over(window)).cast("bigint")
    is_last = ~F.lead(value_col).over(window).eqNullSafe(F.col(value_col))
    band_offset = F.min("_preceding").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding = band_offset + F.rank().over(window) - 1
    return ranked.withColumns(
        {"equal": tie_index + 1, "_preceding": preceding, "_last": is_last}
    ).filter("_last")

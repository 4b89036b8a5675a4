"""Window functions for keyed time series."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casecurve.columns import quote_columns
from casecurve.functions.rates import COUNT_AVERAGE_TYPE, exact_mean

# The published "seven-day" average has always covered the current row and the seven before it.
MOVING_AVERAGE_ROWS = 8


@dataclass(frozen=True)
class SeriesSpec:
    """Defines one time series per value of ``keys``, with at most one row per value of ``order``.

    Aggregate to that grain first. Series length is then bounded by the number of dates, regardless of the raw
    row count, which prevents skewed window partitions. All windows of one ``SeriesSpec`` share a single
    shuffle and a single sort.
    """

    keys: tuple[str, ...]
    order: str = "report_date"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(
                "A series needs keys; without them all rows would pass through one task"
            )

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by ``keys`` and ordered by ``order``."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The cumulative window frame: the current row and all preceding rows."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def trailing(self, num_rows: int = MOVING_AVERAGE_ROWS) -> WindowSpec:
        """Return a frame of the current row and up to ``num_rows - 1`` preceding rows, regardless of date gaps."""
        return self.window.rowsBetween(1 - num_rows, Window.currentRow)

    def previous(self, column: str) -> Column:
        """Return the previous row's value, or null for the first row."""
        return F.expr(f"lag({quote_columns(column)}) {self._over()}")

    def following(self, column: str) -> Column:
        """Return the next row's value, or null for the last row."""
        return F.expr(f"lead({quote_columns(column)}) {self._over()}")

    def next_known(self, column: str) -> Column:
        """Backfill nulls with the next non-null value, in a single pass and without a reverse sort."""
        return F.coalesce(
            quote_columns(column),
            F.expr(f"lead({quote_columns(column)}) IGNORE NULLS {self._over()}"),
        )

    def change(self, column: str) -> Column:
        """Return the difference from the previous value. It may be negative, and is 0 if either value is null."""
        return F.expr(
            f"coalesce({quote_columns(column)} - lag({quote_columns(column)}) {self._over()}, 0)"
        )

    def with_averages(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        result_type: str = COUNT_AVERAGE_TYPE,
        length: int = MOVING_AVERAGE_ROWS,
    ) -> DataFrame:
        """Add trailing moving averages over ``length`` rows, to four decimal places.

        ``columns`` maps each output name to an integer column without nulls. Spark recomputes a sliding
        frame for every row, so summing integers and dividing once is much faster than averaging decimals.
        """
        if length < 1:
            raise ValueError(f"An average needs at least one row, not {length}")
        over_clause = self._over(f"ROWS {length - 1:d} PRECEDING")
        sums = {
            name: F.expr(f"sum(bigint({quote_columns(column)})) {over_clause}")
            for name, column in columns.items()
        }
        frame_size = F.expr(f"least(row_number() {self._over()}, {length:d})")
        means = {name: exact_mean(name, "_size", result_type) for name in columns}
        return (
            df.withColumns({**sums, "_size": frame_size})
            .withColumns(means)
            .drop("_size")
        )

    def number_runs(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``run``, an ID shared by consecutive rows of a series with the same ``column`` value."""
        has_changed = ~F.col(column).eqNullSafe(self.previous(column))
        return df.withColumn("run", has_changed).withColumn(
            "run", F.count_if("run").over(self.so_far)
        )

    def _over(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {quote_columns(*self.keys)} ORDER BY {quote_columns(self.order)} {frame})"

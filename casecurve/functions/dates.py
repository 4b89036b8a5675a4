"""Date helpers. None of them use time-zone-aware timestamps, so results do not depend on the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from casecurve.columns import quote_columns

# A report is due the morning after its report date.
LATE_THRESHOLD_DAYS = 2


@dataclass(frozen=True)
class Period:
    """An inclusive range of report dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}"
            )

    @property
    def years(self) -> list[str]:
        """The ``year`` partition values that overlap the period."""
        return [f"{year:04}" for year in range(self.first.year, self.last.year + 1)]

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the period."""
        first_index, last_index = (
            day.year * 12 + day.month - 1 for day in (self.first, self.last)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(first_index, last_index + 1)
        ]


PUBLICATION_PERIOD = Period(date(2020, 4, 1), date(2020, 12, 31))


def parse_partition_date() -> Column:
    """Parse a date from the ``year`` (four digits), ``month`` and ``day`` (one or two each) strings; null if invalid.

    Spark's cast validates the digits and the calendar date, but also accepts longer years, surrounding spaces and
    a trailing time. The length and last-digit checks reject those at a fraction of the cost of a regular expression.
    """
    return F.expr("""
        CASE WHEN octet_length(year) = 4 AND octet_length(month) <= 2 AND octet_length(day) <= 2
            AND right(day, 1) BETWEEN '0' AND '9' AND year <> '0000'
        THEN try_cast(concat(year, '-', month, '-', day) AS date) END
    """)


def date_partition_values(date_col: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for a date."""
    widths = {"year": 4, "month": 2, "day": 2}
    return {
        part: F.lpad(F.extract(F.lit(part), date_col).cast("string"), width, "0")
        for part, width in widths.items()
    }


def format_midnight(date_col: str = "report_date") -> Column:
    """Format a date as ``yyyy-MM-dd 00:00:00`` for dashboards."""
    return F.expr(f"concat(string({quote_columns(date_col)}), ' 00:00:00')")


def month_start(date_col: Column | str = "report_date") -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str = "report_date") -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, dropping any time zone without converting."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def arrived_between(
    start: datetime | None, end: datetime | None, arrival_col: str = "last_update"
) -> Column:
    """Return whether a row's arrival time is in ``[start, end)``. ``None`` leaves that side unbounded.

    A null arrival time is treated as earlier than any timestamp.
    """
    arrival_time = F.col(arrival_col)
    before_end = (
        F.lit(True)
        if end is None
        else arrival_time.isNull() | (arrival_time < timestamp_ntz_literal(end))
    )
    return (
        before_end
        if start is None
        else before_end & (arrival_time >= timestamp_ntz_literal(start))
    )


def delay_days() -> Column:
    """Return the number of calendar days from the report date to arrival; null if either is null."""
    return F.datediff(F.col("last_update").cast("date"), "report_date")


def is_late() -> Column:
    """Return whether a report arrived late; false rather than null if the delay is unknown."""
    return F.coalesce(delay_days() >= LATE_THRESHOLD_DAYS, F.lit(False))

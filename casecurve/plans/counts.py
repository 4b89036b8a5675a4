"""Aggregate raw reports to one row per location and day, the input grain for all other analyses.

Aggregation always runs first. Partial aggregation combines rows within each task before the shuffle, which
removes skew: even a county with a third of all reports is reduced to one row per day.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, COUNTY_KEY
from casecurve.functions.dates import (
    PUBLICATION_PERIOD,
    Period,
    format_midnight,
    parse_partition_date,
)
from casecurve.functions.names import county_label
from casecurve.operators.day_blocks import build_daily_series
from casecurve.plans.population import METRO_COUNTIES
from casecurve.sources.tables import Tables

HOME_COUNTRY = "US"
PREVIEW_ROWS = 20

# Maps each count column to its published name.
PUBLISHED_COUNTS = {
    "confirmed": "numConfirmed",
    "deaths": "numDeaths",
    "recovered": "numRecovered",
}


def filter_dated_reports(reports: DataFrame, period: Period | None = None) -> DataFrame:
    """Add ``report_date`` and keep the reports with a valid date, restricted to ``period`` if given.

    The filters reference only partition columns, which enables partition pruning.
    """
    dated_reports = reports.withColumn("report_date", parse_partition_date())
    if period is None:
        return dated_reports.filter(F.col("report_date").isNotNull())
    return dated_reports.filter(
        F.col("year").isin(period.years)
        & F.col("report_date").between(period.first, period.last)
    )


def filter_home_country(reports: DataFrame) -> DataFrame:
    """Keep the reports from ``HOME_COUNTRY``, the country that reports at county level."""
    return reports.filter(F.col("country_region") == HOME_COUNTRY)


def filter_county_reports(
    reports: DataFrame, period: Period | None = None
) -> DataFrame:
    """Apply ``filter_dated_reports`` to the home country's reports that have a non-null county key."""
    return filter_dated_reports(
        filter_not_null(filter_home_country(reports), *COUNTY_KEY), period
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def aggregate_daily_counts(
    dated_reports: DataFrame, count_columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Sum ``count_columns`` per county and date, including duplicates. The sum is null if all values are null.

    When followed by windows over many counties, ``build_daily_series`` returns the same rows more cheaply.
    """
    return dated_reports.groupBy(*COUNTY_KEY, "report_date").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def compute_county_totals(reports: DataFrame) -> DataFrame:
    """Sum confirmed cases as ``total`` per county and report date. The total is null if all values are null."""
    return build_daily_series(
        filter_county_reports(reports), COUNTY_KEY, ["confirmed"]
    ).withColumnRenamed("confirmed", "total")


def compute_non_null_county_totals(reports: DataFrame) -> DataFrame:
    """Return ``compute_county_totals`` for only the dates with a non-null total."""
    return compute_county_totals(filter_not_null(reports, "confirmed"))


def compute_site_totals(reports: DataFrame) -> DataFrame:
    """Return the maximum counts per county, ``site`` and date. Unlike a sum, this counts duplicate reports once."""
    return build_daily_series(
        filter_county_reports(reports), (*COUNTY_KEY, "site"), COUNT_COLUMNS, "max"
    )


def published_count_columns() -> list[Column]:
    """Return the daily county count columns with the names and order that dashboards expect."""
    return [
        format_midnight().alias("date"),
        *(
            F.col(column).alias(published_name)
            for column, published_name in PUBLISHED_COUNTS.items()
        ),
        F.col("admin2"),
        F.col("province_state"),
        county_label().alias("county"),
    ]


def build_preview(daily_counts: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``rows`` daily counts in the published schema, numbered by ``row_order``.

    Rows are sorted by date, then by confirmed cases descending.
    """
    sort_keys = [
        F.col("report_date"),
        F.col("confirmed").isNull(),
        -F.col("confirmed"),
        *COUNTY_KEY,
    ]
    top_rows = daily_counts.orderBy(*sort_keys).limit(rows)
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(*sort_keys, F.struct(*published_count_columns()).alias("row"))
        )
    )
    return top_rows.select(F.posexplode(sorted_rows)).select(
        (F.col("pos") + 1).alias("row_order"), "col.row.*"
    )


def union_slices(rows: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Return the UNION ALL of ``rows`` filtered by each condition, in a single pass over the input."""
    match_count = reduce(
        add, (F.when(condition, 1).otherwise(0) for condition in conditions)
    )
    matched = rows.filter(reduce(or_, conditions))
    return matched.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), match_count))
    ).drop("_copy")


def county_daily_counts(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Return daily counts for every reported county, including those with no name or census rows."""
    reports = filter_dated_reports(
        filter_home_country(Tables(spark, location).reports), period
    )
    return aggregate_daily_counts(reports).select(*published_count_columns())


def daily_counts_preview(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Return the first 20 daily counts, sorted by date and then by confirmed cases descending."""
    return build_preview(
        aggregate_daily_counts(
            filter_county_reports(Tables(spark, location).reports, period)
        )
    )


def county_slices_union(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Return the UNION ALL of daily counts for counties with a metro county's name (in any state) and for Virginia."""
    daily_counts = aggregate_daily_counts(
        filter_county_reports(Tables(spark, location).reports, period)
    )
    conditions = [
        *(F.col("admin2") == rule.admin2 for rule in METRO_COUNTIES),
        F.col("province_state") == "Virginia",
    ]
    return union_slices(daily_counts, conditions).select(*published_count_columns())

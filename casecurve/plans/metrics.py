"""The library's core published metrics: rates, day-over-day changes and moving averages.

All metrics follow the same rules. A change is relative to the previous report date, regardless of any gap,
and is 0 if either value is null. Rates are rounded before their changes are computed. Moving averages use
row-based windows, not calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, COUNTY_KEY, COUNTY_DAY_KEY
from casecurve.functions.dates import PUBLICATION_PERIOD, Period
from casecurve.functions.rates import RATE_AVERAGE_TYPE, rounded_rate
from casecurve.operators.day_blocks import build_daily_series
from casecurve.operators.joins import SALT_COLUMN, join_dimension, salted_join
from casecurve.operators.series import SeriesSpec
from casecurve.plans.counts import (
    PUBLISHED_COUNTS,
    filter_county_reports,
    compute_county_totals,
    aggregate_daily_counts,
    filter_dated_reports,
    published_count_columns,
)
from casecurve.plans.population import (
    METRO_COUNTIES,
    CountyRule,
    compute_county_populations,
    compute_populations_for_rules,
)
from casecurve.sources.tables import Tables

COUNTY_SERIES = SeriesSpec(COUNTY_KEY)
SITE_SERIES = SeriesSpec((*COUNTY_KEY, "site"))

# Published column names. Confirmed cases have no suffix, and the recovered average omits the word "Average".
_NAME_PARTS = {"confirmed": "", "deaths": "Deaths", "recovered": "Recovered"}
_AVERAGE_NAMES = {
    "confirmed": "movingAveragePerM",
    "deaths": "movingAverageDeathsPerM",
    "recovered": "movingRecoveredPerM",
}


def compute_published_metrics(
    daily_counts: DataFrame, populations: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the 25 published columns from ``aggregate_daily_counts`` output for each county in ``populations``.

    ``within`` lists additional partition columns from ``populations``, such as ``area``. A county gets a separate
    series for each combination of their values, and these columns come first in the output.
    """
    if within:
        joined = salted_join(daily_counts, populations, COUNTY_KEY)
        series = SeriesSpec((SALT_COLUMN, *within, *COUNTY_KEY))
    else:
        joined = join_dimension(daily_counts, populations, COUNTY_KEY)
        series = COUNTY_SERIES
    rate_names = {count: f"{PUBLISHED_COUNTS[count]}PerM" for count in COUNT_COLUMNS}
    suffixes = _NAME_PARTS | {
        rate_names[count]: f"{_NAME_PARTS[count]}PerM" for count in COUNT_COLUMNS
    }
    change_columns = {}
    for column, suffix in suffixes.items():
        change_columns[f"dayBefore{suffix}"] = series.previous(column)
        change_columns[f"change{suffix}"] = series.change(column)
    averages = {
        name: f"change{_NAME_PARTS[count]}PerM"
        for count, name in _AVERAGE_NAMES.items()
    }
    return (
        joined.withColumns(
            {rate_name: rounded_rate(count) for count, rate_name in rate_names.items()}
        )
        .withColumns(change_columns)
        .transform(series.with_averages, averages, RATE_AVERAGE_TYPE)
        .select(
            *within,
            *published_count_columns(),
            *rate_names.values(),
            *change_columns,
            *averages,
        )
    )


def aggregate_daily_counts_for_rules(
    reports: DataFrame,
    rules: Sequence[CountyRule] = METRO_COUNTIES,
    period: Period = PUBLICATION_PERIOD,
) -> DataFrame:
    """Aggregate daily counts for the few counties in ``rules``, pushing the name filter down to the scan."""
    predicate = F.lit(False)
    for rule in rules:
        predicate |= (F.col("province_state") == rule.state) & (
            F.col("admin2") == rule.admin2
        )
    return aggregate_daily_counts(
        filter_county_reports(reports.filter(predicate), period)
    )


def compute_county_changes(reports: DataFrame) -> DataFrame:
    """Return ``compute_county_totals`` with a ``change`` column holding the new cases."""
    return compute_county_totals(reports).withColumn(
        "change", COUNTY_SERIES.change("total")
    )


def compute_case_trend(reports: DataFrame) -> DataFrame:
    """Return ``compute_county_changes`` with the ``moving_average`` of new cases."""
    return COUNTY_SERIES.with_averages(
        compute_county_changes(reports), {"moving_average": "change"}
    )


def compute_rate_trend(totals: DataFrame, populations: DataFrame) -> DataFrame:
    """Add the ``rate`` per million, its ``change`` and the ``moving_average`` of that change to county ``totals``."""
    return (
        join_dimension(totals, populations, COUNTY_KEY)
        .withColumn("rate", rounded_rate("total"))
        .withColumn("change", COUNTY_SERIES.change("rate"))
        .transform(
            COUNTY_SERIES.with_averages, {"moving_average": "change"}, RATE_AVERAGE_TYPE
        )
        .drop("population")
    )


def compute_long_metrics(
    daily_counts: DataFrame,
    populations: DataFrame,
    counts: Sequence[str],
    base: int,
    rows: int,
) -> DataFrame:
    """Return one row per county, date and count, with rates per ``base`` residents and averages over ``rows`` rows.

    Windows are computed in wide format and the result is unpivoted last, so each county-day is shuffled once.
    """
    rate_columns = {f"{count}_rate": rounded_rate(count, base=base) for count in counts}
    change_columns = {
        f"{column}_change": COUNTY_SERIES.change(column)
        for column in (*counts, *rate_columns)
    }
    wide_df = (
        join_dimension(daily_counts, populations, COUNTY_KEY)
        .withColumns(rate_columns)
        .withColumns(change_columns)
        .transform(
            COUNTY_SERIES.with_averages,
            {f"{column}_average": column for column in change_columns},
            length=rows,
        )
    )
    metric_structs = (
        F.struct(
            F.lit(count).alias("series"),
            F.col(count).alias("total"),
            F.col(f"{count}_change").alias("change"),
            F.col(f"{count}_change_average").alias("average_change"),
            F.col(f"{count}_rate").alias("rate"),
            F.col(f"{count}_rate_change").alias("rate_change"),
            F.col(f"{count}_rate_change_average")
            .cast(RATE_AVERAGE_TYPE)
            .alias("average_rate_change"),
        )
        for count in counts
    )
    return wide_df.select(*COUNTY_DAY_KEY, F.inline(F.array(*metric_structs)))


def compute_place_changes(
    reports: DataFrame, place_keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute daily sums at any geographic level, with their ``previous_``, ``new_`` and ``average_`` columns."""
    series = SeriesSpec(tuple(place_keys))
    previous_columns = {f"previous_{count}": series.previous(count) for count in counts}
    change_columns = {f"new_{count}": series.change(count) for count in counts}
    changes = build_daily_series(
        filter_dated_reports(reports), place_keys, counts
    ).withColumns(previous_columns | change_columns)
    return series.with_averages(
        changes, {f"average_{count}": f"new_{count}" for count in counts}
    )


def regional_metrics(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Return the 25 published columns for the six metro counties, without publishing them."""
    tables = Tables(spark, location)
    return compute_published_metrics(
        aggregate_daily_counts_for_rules(tables.reports, period=period),
        compute_populations_for_rules(tables.census),
    )


def series_metrics_long(
    spark: SparkSession,
    location: str,
    counts: Sequence[str] = COUNT_COLUMNS,
    base: int = 100_000,
    rows: int = 14,
) -> DataFrame:
    """Return county metrics in long format, with configurable count columns, rate base and window length."""
    tables = Tables(spark, location)
    daily_counts = build_daily_series(
        filter_county_reports(tables.reports), COUNTY_KEY, counts
    )
    return compute_long_metrics(
        daily_counts,
        compute_county_populations(tables.census, tables.labels),
        counts,
        base,
        rows,
    )


def world_province_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return new cases and deaths, with their moving averages, for every province and state worldwide."""
    return compute_place_changes(
        Tables(spark, location).reports,
        ["country_region", "province_state"],
        ["confirmed", "deaths"],
    )

"""County time series transformations that account for calendar days, gaps and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, COUNTY_KEY, COUNTY_DAY_KEY
from casecurve.functions.rates import exact_mean, safe_ratio
from casecurve.operators.day_blocks import build_daily_series
from casecurve.operators.ranking import rank_distinct_values
from casecurve.operators.series import SeriesSpec
from casecurve.plans.counts import (
    filter_county_reports,
    compute_county_totals,
    compute_non_null_county_totals,
    filter_not_null,
    compute_site_totals,
)
from casecurve.plans.metrics import COUNTY_SERIES, SITE_SERIES
from casecurve.sizing import repartition_by_size
from casecurve.sources.tables import Tables

# Ordering by day number allows range frames to be specified in days.
_CALENDAR_SERIES = SeriesSpec(COUNTY_KEY, "day_number")


def compare_averages(totals: DataFrame, days: int = 7) -> DataFrame:
    """Compute both the published row-based moving average and a moving average over ``days`` calendar days."""
    trailing_window = _CALENDAR_SERIES.window.rangeBetween(1 - days, Window.currentRow)
    calendar_columns = {
        "days_reported": F.count("*").over(trailing_window),
        "recent_cases": F.sum("change").over(trailing_window),
    }
    return (
        _with_day_number(totals)
        .withColumn("change", _CALENDAR_SERIES.change("total"))
        .withColumns(calendar_columns)
        .transform(_CALENDAR_SERIES.with_averages, {"row_average": "change"})
        .withColumn("days", F.lit(days))
        .withColumn("calendar_average", exact_mean("recent_cases", "days"))
        .select(
            *COUNTY_DAY_KEY,
            "total",
            "change",
            "days_reported",
            "row_average",
            "calendar_average",
        )
    )


def fill_gaps(totals: DataFrame) -> DataFrame:
    """Return one row per day from each county's first total to its last, with forward-filled and interpolated values.

    Each row is exploded into the days before the next one, which avoids joining a calendar table.
    """
    intervals = totals.withColumns(
        {
            "span": F.coalesce(
                F.datediff(COUNTY_SERIES.following("report_date"), "report_date"),
                F.lit(1),
            ),
            "rise": F.zeroifnull(
                COUNTY_SERIES.following("total") - F.col("total")
            ).cast("double"),
        }
    )
    return intervals.withColumn(
        "age_days", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *COUNTY_KEY,
        F.date_add("report_date", "age_days").alias("report_date"),
        F.col("total").alias("carried_total"),
        "age_days",
        (F.col("total") + F.col("rise") * F.col("age_days") / F.col("span")).alias(
            "interpolated_total"
        ),
    )


def align_outbreaks(totals: DataFrame, threshold: int = 100) -> DataFrame:
    """Compute the min, exact median and max total by state and days since a county reached ``threshold`` cases."""
    threshold_date = F.min(
        F.when(F.col("total") >= threshold, F.col("report_date"))
    ).over(COUNTY_SERIES.so_far)
    aligned = totals.withColumn(
        "days_since", F.datediff("report_date", threshold_date)
    ).filter(F.col("days_since") >= 0)
    group_keys = ["province_state", "days_since"]
    # A median candidate has at most half of the counties on either side. Each group has one or two candidates.
    median_candidate = F.when(
        F.abs(F.col("below") - F.col("above")) <= F.col("equal"), F.col("total")
    )
    # Even a large state is split into one group per day, which limits skew.
    return (
        rank_distinct_values(aligned, group_keys, "total", many_groups=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("equal").alias("counties"),
            F.min("total").alias("min_total"),
            F.avg(median_candidate).alias("median_total"),
            F.max("total").alias("max_total"),
        )
    )


def fatality_ratios(daily_counts: DataFrame, lag_days: int = 14) -> DataFrame:
    """Divide deaths by same-day cases (crude) and by the latest cases from at least ``lag_days`` earlier (lagged)."""
    lagged_window = _CALENDAR_SERIES.window.rangeBetween(
        Window.unboundedPreceding, -lag_days
    )

    def get_lagged_value(column: str) -> Column:
        return F.last(
            F.when(F.col("confirmed").isNotNull(), F.col(column)), ignorenulls=True
        ).over(lagged_window)

    return (
        _with_day_number(daily_counts.select(*COUNTY_DAY_KEY, "confirmed", "deaths"))
        .withColumns(
            {
                "base_date": get_lagged_value("report_date"),
                "base_confirmed": get_lagged_value("confirmed"),
            }
        )
        .withColumn("crude_ratio", safe_ratio("deaths", "confirmed"))
        .withColumn("lagged_ratio", safe_ratio("deaths", "base_confirmed"))
        .drop("day_number")
    )


def enforce_monotonic_totals(totals: DataFrame) -> DataFrame:
    """Cap each total at the minimum of all later totals, making the series non-decreasing.

    Negative totals are dropped first, since a single one would propagate to all earlier dates.
    """
    # Descending order makes this a running minimum; an unbounded following frame takes quadratic time in Spark.
    descending_window = Window.partitionBy(*COUNTY_KEY).orderBy(F.desc("report_date"))
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_change(column: str) -> Column:
        return F.zeroifnull(F.col(column) - F.lead(column).over(descending_window))

    return (
        totals.filter(F.col("total") >= 0)
        .withColumn("repaired_total", F.min("total").over(running_window))
        .select(
            *COUNTY_DAY_KEY,
            "total",
            compute_change("total").alias("change"),
            "repaired_total",
            compute_change("repaired_total").alias("repaired_change"),
        )
    )


def forward_fill_site_totals(site_totals: DataFrame) -> DataFrame:
    """Sum the output of ``compute_site_totals`` per county and report date, both as reported and forward-filled.

    The reported sum drops whenever a site skips a day; the forward-filled sum does not. The latter is computed
    as a running sum of per-site deltas, which avoids generating rows for the skipped days.
    """
    previous_total = SITE_SERIES.previous("confirmed")
    deltas = site_totals.withColumns(
        {
            "rise": F.col("confirmed") - F.zeroifnull(previous_total),
            "first": previous_total.isNull(),
        }
    )
    county_days = deltas.groupBy(*COUNTY_DAY_KEY).agg(
        F.count("*").alias("reporting_sites"),
        F.sum("confirmed").alias("reported_total"),
        F.count_if("first").alias("new_sites"),
        F.sum("rise").alias("rise"),
    )
    return repartition_by_size(county_days, COUNTY_KEY).select(
        *COUNTY_DAY_KEY,
        "reporting_sites",
        F.sum("new_sites").over(COUNTY_SERIES.so_far).alias("known_sites"),
        "reported_total",
        F.sum("rise").over(COUNTY_SERIES.so_far).alias("completed_total"),
    )


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day_number", F.unix_date("report_date"))


def calendar_moving_average(spark: SparkSession, location: str) -> DataFrame:
    """Return the seven-calendar-day average of new cases alongside the published eight-row average."""
    return compare_averages(compute_county_totals(Tables(spark, location).reports))


def gap_filled_series(spark: SparkSession, location: str) -> DataFrame:
    """Return daily county totals with missing days forward-filled and interpolated."""
    return fill_gaps(compute_non_null_county_totals(Tables(spark, location).reports))


def outbreak_aligned_curves(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each state's county curves, aligned on the day each county reached 100 cases."""
    return align_outbreaks(
        compute_non_null_county_totals(Tables(spark, location).reports)
    )


def lagged_fatality_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's ratio of deaths to the cases known two weeks earlier."""
    return fatality_ratios(
        build_daily_series(
            filter_county_reports(Tables(spark, location).reports),
            COUNTY_KEY,
            COUNT_COLUMNS,
        )
    )


def monotone_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return non-decreasing county totals, with downward corrections applied to earlier dates."""
    return enforce_monotonic_totals(
        compute_non_null_county_totals(Tables(spark, location).reports)
    )


def site_completed_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return county totals with each site's missing days forward-filled and duplicate reports counted once."""
    return forward_fill_site_totals(
        compute_site_totals(
            filter_not_null(Tables(spark, location).reports, "confirmed")
        )
    )

"""Data quality checks on source feeds: gaps, stale totals, backlogs, delays and coverage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.columns import (
    COUNTY_KEY,
    COUNTY_DAY_KEY,
    DATE_PARTITION_COLUMNS,
    SOURCE_KEY,
)
from casecurve.functions.arrays import median_of_sorted
from casecurve.functions.dates import (
    LATE_THRESHOLD_DAYS,
    Period,
    delay_days,
    month_start,
    parse_partition_date,
    week_start,
)
from casecurve.operators.day_blocks import build_daily_series, pack_days, unpack_days
from casecurve.operators.series import SeriesSpec
from casecurve.plans.counts import (
    filter_county_reports,
    filter_dated_reports,
    filter_home_country,
    compute_non_null_county_totals,
    filter_not_null,
)
from casecurve.plans.metrics import COUNTY_SERIES, compute_county_changes
from casecurve.sizing import repartition_by_size
from casecurve.sources.tables import Tables

MONTHLY_CUTOFFS = tuple(Period(date(2020, 4, 1), date(2021, 4, 1)).months)

# A HyperLogLog sketch with 2 ** SKETCH_BITS buckets estimates distinct sources with a standard error of 0.8%.
SKETCH_BITS = 14


def find_gaps(reports: DataFrame) -> DataFrame:
    """Find date ranges with no reports, from each source's first date to the latest date across all sources."""
    latest_date = (
        reports.select(*DATE_PARTITION_COLUMNS)
        .distinct()
        .agg(F.max(parse_partition_date()))
        .scalar()
    )
    source_dates = build_daily_series(
        filter_dated_reports(reports), SOURCE_KEY, columns=()
    )
    next_date = SeriesSpec(SOURCE_KEY).following("report_date")
    gaps = source_dates.withColumn("following", next_date).select(
        *SOURCE_KEY,
        F.date_add("report_date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("following", 1), latest_date).alias("gap_end"),
        F.col("following").isNull().alias("ongoing"),
    )
    missing_days = F.datediff("gap_end", "gap_start") + 1
    return gaps.filter(missing_days > 0).select(
        *SOURCE_KEY,
        "gap_start",
        "gap_end",
        missing_days.alias("missing_days"),
        "ongoing",
    )


def find_stale_streaks(totals: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of at least ``min_days`` identical positive totals, along with the change that ended each run.

    Most runs last one day. The first ``min_days - 1`` rows of each run are filtered out before grouping, so short
    runs use no aggregation memory.
    """
    lag_offset = max(min_days - 1, 0)
    lagged_columns = {
        f"earlier_{name}": F.lag(name, lag_offset).over(COUNTY_SERIES.window)
        for name in ("run", "report_date")
    }
    with_next_change = totals.withColumn(
        "next_change", COUNTY_SERIES.following("total") - F.col("total")
    )
    return (
        COUNTY_SERIES.number_runs(with_next_change, "total")
        .withColumns(lagged_columns)
        .filter((F.col("total") > 0) & (F.col("earlier_run") == F.col("run")))
        .groupBy(*COUNTY_KEY, "run")
        .agg(
            F.min("earlier_report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            (F.count("*") + lag_offset).alias("reported_days"),
            F.max("total").alias("total"),
            F.max_by("next_change", "report_date").alias("next_change"),
        )
        .drop("run")
    )


def find_spikes(
    changes: DataFrame, baseline_rows: int = 14, factor: int = 5, min_change: int = 20
) -> DataFrame:
    """Find changes that exceed, in absolute value, ``factor`` times the median of the previous ``baseline_rows``."""
    recent_changes = F.collect_list("change").over(
        COUNTY_SERIES.window.rowsBetween(-baseline_rows, -1)
    )
    abs_change = F.abs("change")
    return (
        changes.withColumn("recent", recent_changes)
        .filter((abs_change >= min_change) & (F.size("recent") == baseline_rows))
        .withColumn("ordered", F.sort_array("recent"))
        .withColumn("baseline", median_of_sorted("ordered"))
        .filter(abs_change > factor * F.abs("baseline"))
        .select(
            *COUNTY_DAY_KEY,
            "change",
            "baseline",
            F.when(F.col("change") > 0, "spike").otherwise("drop").alias("kind"),
        )
    )


def measure_delays(reports: DataFrame) -> DataFrame:
    """Compute reporting delay statistics, in days, per state and month.

    Reports are first aggregated into a histogram of delays, so the window for the exact percentile covers
    a few dozen rows instead of all of a state's reports.
    """
    group_keys = ["province_state", "month_start"]
    histogram = (
        filter_dated_reports(filter_home_country(reports))
        .groupBy(
            "province_state",
            month_start().alias("month_start"),
            delay_days().alias("delay"),
        )
        .agg(F.count("*").alias("reports"), F.count("last_update").alias("stamped"))
    )
    month_window = Window.partitionBy(*group_keys)
    reaches_p99 = 100 * F.sum("stamped").over(
        month_window.orderBy("delay")
    ) >= 99 * F.sum("stamped").over(month_window)
    delay = F.col("delay")
    return (
        histogram.withColumn("covers_99", reaches_p99)
        .groupBy(*group_keys)
        .agg(
            F.sum("reports").alias("report_rows"),
            F.sum(F.col("reports") - F.col("stamped")).alias("unstamped_rows"),
            F.sum(
                F.when(delay >= LATE_THRESHOLD_DAYS, F.col("reports")).otherwise(0)
            ).alias("late_rows"),
            F.try_divide(F.sum(delay * F.col("stamped")), F.sum("stamped")).alias(
                "mean_delay"
            ),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def reconstruct_as_of(
    reports: DataFrame, cutoffs: Sequence[date] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Return each county's latest total as of the start of each cutoff date, along with its final revised value.

    Each report is tagged with the first cutoff after its arrival instead of being duplicated for every cutoff.
    Only the latest record per county and tag is propagated to later cutoffs.
    """
    arrival_date = F.greatest("report_date", F.col("last_update").cast("date"))
    first_cutoff = F.coalesce(
        *(
            F.when(F.col("arrival") < cutoff, F.lit(cutoff))
            for cutoff in sorted(cutoffs)
        )
    )
    with_arrival = filter_county_reports(
        filter_not_null(reports, "confirmed")
    ).withColumn("arrival", arrival_date)
    keys = [*COUNTY_KEY, "known_from"]
    # Repartition by county once so that the window and both aggregations below share a single shuffle.
    blocks = repartition_by_size(
        pack_days(
            with_arrival.withColumn("known_from", first_cutoff), keys, ["confirmed"]
        ),
        COUNTY_KEY,
    )
    as_of_window = Window.partitionBy(*COUNTY_DAY_KEY).orderBy(
        F.asc_nulls_last("known_from")
    )
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versioned_totals = unpack_days(blocks, keys, ["confirmed"]).withColumns(
        {
            "known_total": F.sum("confirmed").over(as_of_window),
            "final_total": F.sum("confirmed").over(full_window),
        }
    )
    return (
        versioned_totals.groupBy(*COUNTY_KEY, "known_from")
        .agg(
            F.max(
                F.struct("report_date", "known_from", "known_total", "final_total")
            ).alias("figure")
        )
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(F.col("cutoff") >= F.col("known_from"))
        .groupBy("cutoff", *COUNTY_KEY)
        .agg(F.max("figure").alias("figure"))
        .select(
            "cutoff",
            *COUNTY_KEY,
            "figure.report_date",
            "figure.known_total",
            "figure.final_total",
        )
    )


def estimate_coverage(reports: DataFrame) -> DataFrame:
    """Count reports and estimate distinct sources per week, per month and overall.

    Each report is added to a single HyperLogLog sketch, keyed by week and month. Those sketches are then merged
    to produce all three grains.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    source_hash = F.xxhash64(
        *SOURCE_KEY, *(F.col(name).isNull() for name in SOURCE_KEY)
    )
    sketches = (
        filter_dated_reports(reports)
        .groupBy(week_start().alias("week"), month_start().alias("month"))
        .agg(
            F.min("report_date").alias("first_date"),
            F.count("*").alias("report_rows"),
            F.hll_sketch_agg(source_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("all", F.lit(None).cast("date"))
        .unpivot(
            ["first_date", "report_rows", "sketch"],
            ["week", "month", "all"],
            "grain",
            "start",
        )
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("first_date")).alias("period_start"),
            F.sum("report_rows").alias("report_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sources"),
        )
        .drop("start")
    )


def reporting_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return the date ranges in which a source sent no reports, including sources that stopped reporting."""
    return find_gaps(Tables(spark, location).reports)


def stale_count_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Return totals that were unchanged for at least seven reported days, along with the change that followed."""
    return find_stale_streaks(
        compute_non_null_county_totals(Tables(spark, location).reports)
    )


def backlog_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Return the days whose change is an outlier relative to the county's recent baseline."""
    return find_spikes(compute_county_changes(Tables(spark, location).reports))


def reporting_delays(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's reporting delays, which determine the lookback window a refresh needs."""
    return measure_delays(Tables(spark, location).reports)


def counts_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's latest total as of the start of each month, along with its final revised value."""
    return reconstruct_as_of(Tables(spark, location).reports)


def approx_reporting_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate number of distinct reporting sources per week, per month and overall."""
    return estimate_coverage(Tables(spark, location).reports)

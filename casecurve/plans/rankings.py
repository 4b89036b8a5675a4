"""County rankings, peaks and high-incidence episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY
from casecurve.functions.rates import rounded_rate
from casecurve.operators.ranking import rank_distinct_values
from casecurve.plans.counts import compute_county_totals, compute_non_null_county_totals
from casecurve.plans.metrics import COUNTY_SERIES, compute_rate_trend
from casecurve.plans.population import compute_county_populations
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables


def snapshot_counties(totals: DataFrame, populations: DataFrame) -> DataFrame:
    """Return each county's latest total and rate, its rank in its state, and its lag in days behind the latest report."""
    latest_totals = totals.groupBy(*COUNTY_KEY).agg(
        F.max("report_date").alias("report_date"),
        F.max_by("total", "report_date").alias("total"),
    )
    county_rates = materialize(
        latest_totals.join(populations, list(COUNTY_KEY), "left").withColumn(
            "rate", rounded_rate("total")
        )
    )
    rate_ranks = rank_distinct_values(county_rates, ["province_state"], "rate")
    max_report_date = county_rates.agg(F.max("report_date")).scalar()
    return county_rates.join(rate_ranks, ["province_state", "rate"], "left").select(
        *county_rates.columns,
        (F.col("above") + 1).cast("int").alias("state_rank"),
        F.datediff(max_report_date, "report_date").alias("days_behind"),
    )


def select_top_counties(trend: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` counties by moving average for each date.

    Spark applies the limit in each task before the shuffle, so a date's partition receives only each task's top rows.
    """
    rank_window = Window.partitionBy("report_date").orderBy(
        F.desc("moving_average"), *COUNTY_KEY
    )
    ranked = trend.select(
        "report_date",
        F.row_number().over(rank_window).alias("day_rank"),
        *COUNTY_KEY,
        "moving_average",
    )
    return ranked.filter(F.col("day_rank") <= top_n)


def find_peaks(trend: DataFrame) -> DataFrame:
    """Return each county's peak moving average, the first date it was reached, and the latest moving average."""
    peak = F.min(F.struct(-F.col("moving_average"), "report_date"))
    peaks = trend.groupBy(*COUNTY_KEY).agg(
        peak["report_date"].alias("peak_date"),
        F.max("moving_average").alias("peak_average"),
        F.max("report_date").alias("latest_date"),
        F.max_by("moving_average", "report_date").alias("latest_average"),
    )
    return peaks.withColumn("days_since_peak", F.datediff("latest_date", "peak_date"))


def find_episodes(trend: DataFrame, alert_threshold: int = 250) -> DataFrame:
    """Find each county's maximal runs of consecutive rows with a moving average of at least ``alert_threshold``."""
    flagged = trend.withColumns(
        {
            "high": F.col("moving_average") >= alert_threshold,
            "last": COUNTY_SERIES.following("report_date").isNull(),
        }
    )
    return (
        COUNTY_SERIES.number_runs(flagged, "high")
        .filter("high")
        .groupBy(*COUNTY_KEY, "run")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("reported_days"),
            F.max("moving_average").alias("peak_average"),
            F.bool_or("last").alias("ongoing"),
        )
        .drop("run")
    )


def _load_rate_trend(tables: Tables) -> DataFrame:
    return compute_rate_trend(
        compute_county_totals(tables.reports),
        compute_county_populations(tables.census, tables.labels),
    )


def latest_county_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's latest total and rate, its rank in its state, and its staleness in days."""
    tables = Tables(spark, location)
    return snapshot_counties(
        compute_non_null_county_totals(tables.reports),
        compute_county_populations(tables.census, tables.labels),
    )


def daily_top_counties(spark: SparkSession, location: str) -> DataFrame:
    """Return each day's top ten counties by moving average of new cases per million."""
    return select_top_counties(_load_rate_trend(Tables(spark, location)))


def county_peaks(spark: SparkSession, location: str) -> DataFrame:
    """Return the peak date, peak value and latest value of each county's moving average."""
    return find_peaks(_load_rate_trend(Tables(spark, location)))


def high_incidence_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Find the periods in which a county averaged at least 250 new cases per million."""
    return find_episodes(_load_rate_trend(Tables(spark, location)))

"""Estimate the lag between cases and deaths for each state using cross-correlation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecurve.operators.series import SeriesSpec
from casecurve.plans.counts import compute_site_totals
from casecurve.plans.metrics import SITE_SERIES
from casecurve.sources.tables import Tables

# Round correlations to this many decimals when ranking, so that ties do not depend on summation order.
COMPARISON_DECIMALS = 9


def compute_state_log_increases(reports: DataFrame) -> DataFrame:
    """Compute ``cases`` and ``deaths`` per state and date as ln(1 + summed site increases). Decreases count as 0."""

    def clipped_increase(col_name: str) -> Column:
        return F.greatest(SITE_SERIES.change(col_name), F.lit(0)).alias(col_name)

    return (
        compute_site_totals(reports)
        .select(
            "province_state",
            "report_date",
            clipped_increase("confirmed"),
            clipped_increase("deaths"),
        )
        .groupBy("province_state", "report_date")
        .agg(
            F.log1p(F.sum("confirmed")).alias("cases"),
            F.log1p(F.sum("deaths")).alias("deaths"),
        )
    )


def fit_death_lag(
    log_increases: DataFrame, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Find the lag that maximizes the correlation of deaths with earlier cases per state, and the slope at that lag.

    A lag requires at least ``min_pairs`` paired days and nonzero variance in both series. Ties go to the smallest lag.
    """
    lookback_window = SeriesSpec(("province_state",), "day_number").window.rangeBetween(
        -max_lag, Window.currentRow
    )
    pairs_df = (
        log_increases.withColumn("day_number", F.unix_date("report_date"))
        .withColumn(
            "earlier",
            F.collect_list(F.struct("day_number", "cases")).over(lookback_window),
        )
        .withColumn("earlier", F.explode("earlier"))
    )
    x, y = F.col("earlier.cases"), F.col("deaths")
    lag_stats_df = pairs_df.groupBy(
        "province_state",
        (F.col("day_number") - F.col("earlier.day_number")).alias("lag_days"),
    ).agg(
        F.count("*").alias("pairs"),
        # Spark's corr raises on a constant series in ANSI mode, before the filter below could drop it.
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(
            "correlation"
        ),
        F.regr_slope(y, x).alias("slope"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("both_vary"),
    )
    rank_window = Window.partitionBy("province_state").orderBy(
        F.round("correlation", COMPARISON_DECIMALS).desc(), "lag_days"
    )
    return (
        lag_stats_df.filter(F.col("both_vary") & (F.col("pairs") >= min_pairs))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("both_vary", "place")
    )


def death_lag_fit(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the lag in days between cases and deaths for each state."""
    return fit_death_lag(compute_state_log_increases(Tables(spark, location).reports))

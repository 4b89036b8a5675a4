"""Fit exponential growth to cumulative totals by county and month."""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY
from casecurve.functions.dates import month_start
from casecurve.plans.counts import compute_non_null_county_totals
from casecurve.sources.tables import Tables

# Below this daily growth rate, the doubling time is about 20 years or more and is mostly noise.
MIN_DOUBLING_SLOPE = 0.0001


def fit_growth(totals: DataFrame, min_points: int = 7) -> DataFrame:
    """Fit a log-linear least-squares regression to the positive totals of each county and month.

    ``start_total`` is the fitted total on the first of the month, and ``daily_factor`` is the daily growth
    multiplier. All fits are computed in a single aggregation.
    """
    y = F.log("total")
    x = F.dayofmonth("report_date") - 1
    fits_df = (
        totals.filter(F.col("total") > 0)
        .groupBy(*COUNTY_KEY, month_start().alias("month_start"))
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
        )
    )
    return fits_df.filter(F.col("points") >= min_points).select(
        *COUNTY_KEY,
        "month_start",
        "points",
        F.exp("slope").alias("daily_factor"),
        F.exp("intercept").alias("start_total"),
        F.when(F.col("slope") > MIN_DOUBLING_SLOPE, log(2) / F.col("slope")).alias(
            "doubling_days"
        ),
    )


def county_growth_fit(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the growth factor and doubling time for each county and month."""
    return fit_growth(compute_non_null_county_totals(Tables(spark, location).reports))

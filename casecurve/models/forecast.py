"""Forecast each county's new cases one week ahead.

A single linear model, shared by all counties, predicts log weekly cases from the previous four weeks.
A duplicated or mistyped report can badly skew a weekly sum, so each week also has two outlier-robust
features: a trimmed sum and a median-based estimate.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY
from casecurve.functions.arrays import median_of_sorted
from casecurve.functions.dates import week_start
from casecurve.operators.series import SeriesSpec
from casecurve.plans.metrics import compute_county_changes
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables

FIRST_FORECAST_WEEK = date(2021, 1, 4)
HISTORY_WEEKS = 4

# A small ridge penalty keeps the fit well defined when features are collinear.
RIDGE_PENALTY = 0.001


def build_weekly_examples(daily_changes: DataFrame) -> DataFrame:
    """Build ``actual`` cases, the ``previous`` week's cases and ``features`` for each county-week with full history.

    Features are derived from earlier weeks only.
    """
    weekly_metrics = {
        "actual": F.col("cases"),
        "without_extremes": F.col("cases") - F.array_max("days") - F.array_min("days"),
        "from_median_day": 7 * median_of_sorted("days"),
    }
    weekly_df = (
        daily_changes.groupBy(*COUNTY_KEY, week_start().alias("week_start"))
        .agg(
            F.sum("change").alias("cases"),
            F.sort_array(F.collect_list("change")).alias("days"),
        )
        .withColumns(
            {
                name: F.greatest(metric, F.lit(0))
                for name, metric in weekly_metrics.items()
            }
        )
    )
    county_window = SeriesSpec(COUNTY_KEY, "week_start").window
    feature_cols = {
        f"{name}_{lag}": F.log1p(F.lag(name, lag).over(county_window))
        for name in weekly_metrics
        for lag in range(1, HISTORY_WEEKS + 1)
    }
    history_cols = {
        "previous": F.lag("actual").over(county_window),
        "history_start": F.lag("week_start", HISTORY_WEEKS).over(county_window),
    }
    full_history_df = weekly_df.withColumns(feature_cols | history_cols).filter(
        F.datediff("week_start", "history_start") == 7 * HISTORY_WEEKS
    )
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(full_history_df)
    return assembled_df.select(
        *COUNTY_KEY, "week_start", "actual", "previous", "features"
    )


def forecast_weeks(
    daily_changes: DataFrame, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Train on the weeks before ``first_week`` and return the remaining weeks with their ``predicted`` cases.

    Falls back to the previous week's cases if there is no training data.
    """
    examples_df = materialize(build_weekly_examples(daily_changes))
    train_df = examples_df.filter(F.col("week_start") < first_week).withColumn(
        "label", F.log1p("actual")
    )
    test_df = examples_df.filter(F.col("week_start") >= first_week)
    if train_df.isEmpty():
        scored_df = test_df.withColumn("prediction", F.log1p("previous"))
    else:
        scored_df = (
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return scored_df.select(
        *COUNTY_KEY, "week_start", "actual", "previous", predicted.alias("predicted")
    )


def evaluate_forecast(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the root mean squared logarithmic error (RMSLE) of the model and a previous-week baseline."""

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual")) ** 2))

    return forecast_df.agg(
        F.count("*").alias("county_weeks"),
        rmsle("predicted").alias("model_error"),
        rmsle("previous").alias("baseline_error"),
    )


def weekly_case_forecast(
    spark: SparkSession, location: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast each county's new cases one week ahead through 2021, using a model trained on 2020."""
    forecast_df = forecast_weeks(
        compute_county_changes(Tables(spark, location).reports), first_week
    )
    evaluate_forecast(forecast_df).show()
    return forecast_df.drop("previous")

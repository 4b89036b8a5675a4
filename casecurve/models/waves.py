"""Segment each county's time series of new cases into epidemic waves.

The series is cleaned and smoothed, then split at every trough that lies well below the peaks on both
sides of it, so that a minor dip within a wave does not start a new one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY
from casecurve.models.incidence import compute_clean_new_cases
from casecurve.operators.series import SeriesSpec
from casecurve.sources.tables import Tables


def split_waves(
    new_cases: DataFrame,
    smoothing_days: int = 21,
    factor: float = 2.0,
    margin: float = 1.0,
) -> DataFrame:
    """Return one row per county and wave. A county's waves are contiguous and do not overlap.

    A day's level is the centred moving average of new cases over ``smoothing_days``. A trough starts a wave if
    the level on both sides reaches ``factor`` times the trough level plus ``margin`` daily cases; the margin keeps
    a handful of cases from counting as a wave. The last wave is ``ongoing`` until it has fallen from its peak by
    the same threshold. Counties without new cases have no waves.
    """
    half_window = smoothing_days // 2
    smoothing_window = SeriesSpec(COUNTY_KEY, "day_number").window.rangeBetween(
        -half_window, half_window
    )
    curves = (
        new_cases.withColumn("day_number", F.unix_date("report_date"))
        .withColumn(
            "level", F.greatest(F.avg("cases").over(smoothing_window), F.lit(0.0))
        )
        .groupBy(*COUNTY_KEY)
        # One element per calendar day, so the array stays small regardless of county size.
        .agg(
            F.sort_array(
                F.collect_list(F.struct("report_date", "level", "cases"))
            ).alias("days")
        )
        .withColumn("walk", _detect_troughs(F.col("days"), factor, margin))
    )
    daily_df = curves.select(
        *COUNTY_KEY, "walk.troughs", "walk.rising", F.inline("days")
    )
    wave_number = (
        F.size(F.filter("troughs", lambda trough: trough <= F.col("report_date"))) + 1
    )
    return (
        daily_df.withColumn("wave", wave_number)
        .groupBy(*COUNTY_KEY, "wave")
        .agg(
            F.min("report_date").alias("start_date"),
            F.min(F.struct(-F.col("level"), "report_date"))["report_date"].alias(
                "peak_date"
            ),
            F.max("report_date").alias("end_date"),
            F.max("level").alias("peak_daily_cases"),
            F.greatest(F.round(F.sum("cases")).cast("bigint"), F.lit(0)).alias(
                "new_confirmed"
            ),
            F.bool_or(F.col("rising") & (F.col("wave") > F.size("troughs"))).alias(
                "ongoing"
            ),
        )
        .filter(F.col("peak_daily_cases") > 0)
    )


def _detect_troughs(days: Column, factor: float, margin: float) -> Column:
    """Scan ``days`` and return a struct with the detected ``troughs`` and whether the curve ended ``rising``.

    The accumulator tracks the running maximum while rising and the running minimum while falling. The direction
    reverses once the level moves far enough from that extremum; an upward reversal confirms it as a trough.
    """

    def make_state(
        troughs: Column, rising: Column, level: Column, day: Column
    ) -> Column:
        return F.struct(
            troughs.alias("troughs"),
            rising.alias("rising"),
            level.alias("level"),
            day.alias("day"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        troughs = acc["troughs"]
        rising = acc["rising"]
        extremum = acc["level"]
        level = day["level"]
        current_point = (level, day["report_date"])
        starts_falling = rising & (extremum >= factor * level + margin)
        starts_rising = ~rising & (level >= factor * extremum + margin)
        is_new_extremum = F.when(rising, level > extremum).otherwise(level < extremum)
        return (
            F.when(starts_falling, make_state(troughs, F.lit(False), *current_point))
            .when(
                starts_rising,
                make_state(
                    F.array_append(troughs, acc["day"]), F.lit(True), *current_point
                ),
            )
            .when(is_new_extremum, make_state(troughs, rising, *current_point))
            .otherwise(acc)
        )

    initial_state = make_state(
        F.array().cast("array<date>"), F.lit(True), F.lit(0.0), F.lit(None).cast("date")
    )
    return F.aggregate(days, initial_state, update_state)


def wave_segmentation(spark: SparkSession, location: str) -> DataFrame:
    """Return each county's epidemic waves with their start, peak, end and case count."""
    return split_waves(compute_clean_new_cases(Tables(spark, location).reports))

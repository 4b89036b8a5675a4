"""Estimate the weekly effective reproduction number (Cori, Ferguson, Fraser and Cauchemez, 2013).

Past cases weighted by the serial interval give the expected incidence if each case caused exactly one more. The
reproduction number is the ratio of observed to expected cases. A value above 1 means the outbreak is growing.
"""

from collections.abc import Sequence
from math import exp

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY
from casecurve.functions.dates import week_start
from casecurve.models.incidence import compute_clean_new_cases
from casecurve.plans.metrics import COUNTY_SERIES
from casecurve.sources.tables import Tables

# Gamma prior and minimum case count for a reliable estimate, both taken from the paper.
PRIOR_SHAPE = 1.0
PRIOR_SCALE = 5.0
MIN_CASES = 12


def serial_interval_pmf(
    mean: float = 4.7, stddev: float = 2.9, max_days: int = 14
) -> list[float]:
    """Return serial interval probabilities for days 1 to ``max_days``, from a discretized gamma distribution."""
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    density = [day ** (shape - 1) * exp(-day / scale) for day in range(1, max_days + 1)]
    return [value / sum(density) for value in density]


def estimate_reproduction(
    new_cases: DataFrame, serial_interval: Sequence[float], min_cases: int = MIN_CASES
) -> DataFrame:
    """Estimate the posterior mean ``reproduction_number`` and its standard ``deviation`` per county and week.

    Every week gets a row. If the estimate is unreliable, both values are null and ``reason`` is one of:

    - ``short_history``: data is missing for a day of the week or of the preceding ``len(serial_interval)`` days.
    - ``few_cases``: there are fewer than ``min_cases`` new cases.
    - ``few_sources``: fewer than ``min_cases`` earlier cases could have caused them, as in an imported outbreak.

    Negative daily counts, caused by corrections, are clipped to 0.
    """
    county_window = COUNTY_SERIES.window
    expected_cases = sum(
        weight * F.lag("cases", lag).over(county_window)
        for lag, weight in enumerate(serial_interval, 1)
    )
    has_history = F.datediff(
        "report_date", F.lag("report_date", len(serial_interval)).over(county_window)
    ) == len(serial_interval)
    weekly_df = (
        new_cases.withColumn("cases", F.greatest("cases", F.lit(0.0)))
        .withColumn("expected", F.when(has_history, expected_cases))
        .groupBy(*COUNTY_KEY, week_start().alias("week_start"))
        .agg(
            F.count("expected").alias("days"),
            F.sum("cases").alias("new_cases"),
            F.sum("expected").alias("expected"),
        )
    )
    shape = PRIOR_SHAPE + F.col("new_cases")
    rate = 1 / PRIOR_SCALE + F.col("expected")
    reason = (
        F.when(F.col("days") < 7, "short_history")
        .when(F.col("new_cases") < min_cases, "few_cases")
        .when(F.col("expected") < min_cases, "few_sources")
    )
    return weekly_df.select(
        *COUNTY_KEY,
        "week_start",
        "new_cases",
        F.when(reason.isNull(), shape / rate).alias("reproduction_number"),
        F.when(reason.isNull(), F.sqrt(shape) / rate).alias("deviation"),
        reason.alias("reason"),
    )


def reproduction_number(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each county's weekly reproduction number, which indicates whether its outbreak is growing."""
    return estimate_reproduction(
        compute_clean_new_cases(Tables(spark, location).reports), serial_interval_pmf()
    )

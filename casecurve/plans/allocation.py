"""Allocate each state's unassigned cases to its counties so that county totals sum to the state total."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY, COUNTY_DAY_KEY
from casecurve.operators.joins import Lookup, join_dimension
from casecurve.operators.ranking import add_row_numbers
from casecurve.plans.counts import compute_non_null_county_totals
from casecurve.plans.population import (
    compute_county_populations,
    filter_positive_population,
)
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables

UNASSIGNED = "Unassigned"

_STATE_DAY_KEYS = ("province_state", "report_date")


def allocate_unassigned(totals: DataFrame, populations: DataFrame) -> DataFrame:
    """Add ``allocated`` (cases moved to or from each row) and ``adjusted_total`` to the county ``totals``.

    A state's positive unassigned total is split among the counties that have a positive population and reported
    that day, using the largest remainder method: each gets its population-weighted share rounded down, and those
    with the largest remainders get one extra case, with ties broken by name.
    The arithmetic is exact, and no step collects a whole state into a single task.
    """
    is_unassigned = F.col("admin2") == UNASSIGNED
    joined = materialize(
        join_dimension(
            totals,
            filter_positive_population(populations).filter(~is_unassigned),
            COUNTY_KEY,
            "left",
        )
    )
    state_totals = joined.groupBy(*_STATE_DAY_KEYS).agg(
        F.sum(F.when(is_unassigned, F.col("total"))).alias("pool"),
        F.sum("population").alias("residents"),
    )
    numerator = "CAST(pool AS decimal(19,0)) * CAST(population AS decimal(18,0))"
    shares = materialize(
        _join_on_state_day(
            joined, state_totals.filter("pool > 0 AND residents > 0")
        ).withColumns(
            {
                "share": F.expr(f"{numerator} div residents"),
                "shortfall": F.expr(f"bigint(residents - {numerator} % residents)"),
            }
        )
    )

    eligible = shares.filter("share IS NOT NULL")
    remaining_cases = eligible.groupBy(*_STATE_DAY_KEYS).agg(
        (F.max("pool") - F.sum("share")).alias("left_over")
    )
    ranked = _join_on_state_day(
        add_row_numbers(eligible, _STATE_DAY_KEYS, ["shortfall", "admin2"], "place"),
        remaining_cases,
    )
    allocations = ranked.selectExpr(
        *COUNTY_DAY_KEY, "total", "share + int(place <= left_over) AS allocated"
    )
    deduction = F.zeroifnull(F.when(is_unassigned, F.col("pool")))
    ineligible = shares.filter("share IS NULL").select(
        *COUNTY_DAY_KEY, "total", -deduction
    )
    return allocations.union(ineligible).withColumn(
        "adjusted_total", F.col("total") + F.col("allocated")
    )


def _join_on_state_day(df: DataFrame, state_aggregates: DataFrame) -> DataFrame:
    return Lookup.store(state_aggregates).join(
        df, _STATE_DAY_KEYS, spread_by=["admin2"]
    )


def unassigned_case_allocation(spark: SparkSession, location: str) -> DataFrame:
    """Return county totals with each state's unassigned cases allocated by population, in whole cases."""
    tables = Tables(spark, location)
    return allocate_unassigned(
        compute_non_null_county_totals(tables.reports),
        compute_county_populations(tables.census, tables.labels),
    )

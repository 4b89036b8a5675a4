"""Aggregations above the county-day grain: by state, metro area, world, week and month.

Rollups sum daily changes rather than cumulative totals, whose sum would drop whenever a county misses a day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY, LOCATION_KEY
from casecurve.functions.dates import month_start, week_start
from casecurve.functions.rates import per_million, safe_ratio
from casecurve.operators.day_blocks import (
    BLOCK_DAY_OFFSETS,
    build_daily_series,
    pack_days,
)
from casecurve.operators.joins import join_dimension, salted_join
from casecurve.operators.series import SeriesSpec
from casecurve.plans.counts import filter_county_reports, compute_non_null_county_totals
from casecurve.plans.metrics import (
    COUNTY_SERIES,
    compute_county_changes,
    compute_place_changes,
)
from casecurve.plans.population import (
    compute_area_populations,
    compute_county_populations,
    filter_positive_population,
    compute_state_populations,
)
from casecurve.sources.tables import Tables

MAP_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A quantile's rank error is at most the number of counties divided by this value.
QUANTILE_ACCURACY = 1_000


def roll_up_states(changes: DataFrame, populations: DataFrame) -> DataFrame:
    """Sum new county cases by state and date, and add the rate per million and its moving average."""
    # With many states, few counties in a task share a state, so a plain daily groupBy would keep nearly one group per row.
    county_days = changes.withColumns(
        {"counties": F.lit(1), "new_confirmed": F.col("change")}
    )
    state_days = build_daily_series(
        county_days, ["province_state"], ["counties", "new_confirmed"]
    )
    return (
        join_dimension(state_days, populations, ["province_state"], "left")
        .withColumn(
            "average",
            F.avg("new_confirmed").over(SeriesSpec(("province_state",)).trailing()),
        )
        .withColumns(
            {
                "per_million": per_million("new_confirmed"),
                "average_per_million": per_million("average"),
            }
        )
        .drop("average")
    )


def combine_area_rates(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute the rate across reporting counties, and their share of the area's population, per area and date."""
    area_counties = filter_positive_population(populations)
    area_populations = area_counties.groupBy("area").agg(
        F.sum("population").alias("area_population")
    )

    def aggregate_day(day_offset: int) -> Column:
        confirmed = F.col("confirmed")[day_offset]
        return F.struct(
            F.date_add("block_start", day_offset).alias("report_date"),
            F.sum(confirmed).alias("confirmed"),
            F.count(confirmed).alias("counties"),
            F.sum(F.when(confirmed.isNotNull(), F.col("population"))).alias(
                "population"
            ),
        )

    area_blocks = (
        salted_join(
            pack_days(filter_county_reports(reports), COUNTY_KEY, ["confirmed"]),
            area_counties,
            COUNTY_KEY,
        )
        .groupBy("area", "block_start")
        .agg(F.array(*map(aggregate_day, BLOCK_DAY_OFFSETS)).alias("days"))
    )
    return (
        join_dimension(area_blocks, area_populations, ["area"])
        .select("area", F.inline("days"), "area_population")
        .filter(F.col("counties") > 0)
        .withColumns(
            {
                "per_million": per_million("confirmed"),
                "coverage": safe_ratio("population", "area_population"),
            }
        )
        .drop("area_population")
    )


def roll_up_geography(reports: DataFrame) -> DataFrame:
    """Aggregate monthly new cases and deaths at county, state, country and world level, identified by ``geo_level``."""
    sum_exprs = [
        F.sum(column).alias(column) for column in ("new_confirmed", "new_deaths")
    ]
    # The window has already partitioned the rows by place, so this first aggregation needs no shuffle.
    place_months = (
        compute_place_changes(reports, LOCATION_KEY, ["confirmed", "deaths"])
        .groupBy(month_start().alias("month_start"), *LOCATION_KEY)
        .agg(*sum_exprs)
    )
    grouping_sets = [
        ["month_start", *LOCATION_KEY[:depth]] for depth in range(len(LOCATION_KEY) + 1)
    ]
    geo_level = (
        F.when(F.grouping("admin2") == 0, "county")
        .when(F.grouping("province_state") == 0, "state")
        .when(F.grouping("country_region") == 0, "country")
        .otherwise("world")
    )
    return (
        place_months.groupingSets(grouping_sets, "month_start", *LOCATION_KEY)
        .agg(geo_level.alias("geo_level"), *sum_exprs, F.count("*").alias("places"))
        .select(
            "month_start",
            "geo_level",
            *LOCATION_KEY,
            "new_confirmed",
            "new_deaths",
            "places",
        )
    )


def aggregate_weekly_cases(changes: DataFrame) -> DataFrame:
    """Count reported ``days`` and sum new cases per county and Monday-to-Sunday week.

    The output of ``compute_county_changes`` is already sorted by date, so weekly values are computed by differencing
    two running totals at consecutive week ends. Unlike a groupBy, this keeps no per-task hash table of weeks in memory.
    """
    aggregates = {"days": F.count("*"), "new_confirmed": F.sum("change")}
    running_totals = {
        name: aggregate.over(COUNTY_SERIES.so_far)
        for name, aggregate in aggregates.items()
    }
    is_last_in_week = ~week_start(COUNTY_SERIES.following("report_date")).eqNullSafe(
        week_start()
    )
    weekly_deltas = (
        (F.col(name) - F.zeroifnull(COUNTY_SERIES.previous(name))).alias(name)
        for name in aggregates
    )
    week_end_rows = changes.withColumns(
        {**running_totals, "ends_week": is_last_in_week}
    ).filter("ends_week")
    return week_end_rows.select(
        *COUNTY_KEY, week_start().alias("week_start"), *weekly_deltas
    )


def aggregate_monthly_cases(changes: DataFrame) -> DataFrame:
    """Sum new cases per county and calendar month."""
    return changes.groupBy(month_start().alias("month_start"), *COUNTY_KEY).agg(
        F.sum("change").alias("new_confirmed")
    )


def compute_weekly_rates(changes: DataFrame, populations: DataFrame) -> DataFrame:
    """Add the rate per million and the week-over-week growth ratio to the output of ``aggregate_weekly_cases``."""
    weekly_series = SeriesSpec(COUNTY_KEY, "week_start")
    previous_week_cases = F.when(
        F.datediff("week_start", weekly_series.previous("week_start")) == 7,
        weekly_series.previous("new_confirmed"),
    )
    # The window sorts weeks within the series' bounded partitions. The join may reshuffle them but does not buffer them.
    return (
        join_dimension(
            aggregate_weekly_cases(changes).withColumn(
                "week_before", previous_week_cases
            ),
            filter_positive_population(populations),
            COUNTY_KEY,
        )
        .withColumn("per_million", per_million("new_confirmed"))
        .withColumn("growth_ratio", safe_ratio("new_confirmed", "week_before"))
        .drop("population", "week_before")
    )


def estimate_rate_quantiles(totals: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute approximate quantiles of county rates for each date, using a bounded-size sketch."""
    quantiles = F.percentile_approx(
        per_million("total"), list(MAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_dimension(totals, filter_positive_population(populations), COUNTY_KEY)
        .groupBy("report_date")
        .agg(
            F.count("*").alias("counties"),
            *(quantiles[index].alias(name) for index, name in enumerate(MAP_QUANTILES)),
        )
    )


def state_daily_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily new cases per state, with rates per million and their moving average."""
    tables = Tables(spark, location)
    return roll_up_states(
        compute_county_changes(tables.reports),
        compute_state_populations(tables.census, tables.labels),
    )


def area_combined_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute a daily rate per metro area, using only the population of reporting counties as the denominator."""
    tables = Tables(spark, location)
    populations = compute_area_populations(tables.rules, tables.census, tables.labels)
    return combine_area_rates(tables.reports, populations)


def geography_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly new cases and deaths by county, with state, country and world subtotals."""
    return roll_up_geography(Tables(spark, location).reports)


def weekly_incidence(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly new cases per county, with rates per million and week-over-week growth."""
    tables = Tables(spark, location)
    return compute_weekly_rates(
        compute_county_changes(tables.reports),
        compute_county_populations(tables.census, tables.labels),
    )


def approx_rate_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily quantiles of county rates, for use as breaks in a map's colour scale."""
    tables = Tables(spark, location)
    return estimate_rate_quantiles(
        compute_non_null_county_totals(tables.reports),
        compute_county_populations(tables.census, tables.labels),
    )

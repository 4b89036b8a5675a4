"""Streaming jobs for case rates, where late-arriving reports correct previously written results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import (
    COUNTY_KEY,
    COUNTY_DAY_KEY,
    DATE_PARTITION_COLUMNS,
    LOCATION_KEY,
)
from casecurve.functions.rates import reaches_rate
from casecurve.jobs.refresh import (
    read_county_rows_since,
    get_first_changed_dates,
    open_rate_trend_table,
    refresh_rate_trend,
)
from casecurve.operators.joins import filter_raw_rows_by_keys, find_new_distinct_rows
from casecurve.plans.counts import (
    filter_county_reports,
    filter_home_country,
    filter_not_null,
)
from casecurve.plans.population import (
    compute_county_populations,
    filter_positive_population,
)
from casecurve.scratch import materialize, new_scratch_path, staged
from casecurve.sinks.dated_table import DatedTable
from casecurve.sources.schemas import COUNTY_DAY_FIELDS
from casecurve.sources.tables import Tables
from casecurve.streaming.job import StreamJob
from casecurve.streaming.sums import upsert_sums

# Confirmed cases per million residents.
ALERT_LEVELS = (1_000, 10_000, 50_000)

_ALERT_KEYS = [*COUNTY_KEY, "alert_level"]


def find_first_crossings(
    totals_df: DataFrame, populations_df: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return the earliest date on which each county's rate reached each ``alert_level``, with that date's total."""
    return (
        totals_df.join(filter_positive_population(populations_df), list(COUNTY_KEY))
        .withColumn("alert_level", F.explode(F.lit(list(levels))))
        .filter(reaches_rate("total", F.col("alert_level")))
        .groupBy(*COUNTY_KEY, "alert_level")
        .agg(
            F.min("report_date").alias("report_date"),
            F.min_by("total", "report_date").alias("total"),
        )
    )


class CountyMetrics(StreamJob):
    """Maintains each county's rate, change and moving average. Each micro-batch runs one incremental refresh."""

    def __init__(self, spark: SparkSession, path: str, populations_df: DataFrame):
        super().__init__(spark, path)
        self.populations = materialize(populations_df)
        self.table = open_rate_trend_table(spark, f"{path}/metrics")

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_home_country(df).select(
            *LOCATION_KEY, *DATE_PARTITION_COLUMNS, "confirmed"
        )

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        refresh_rate_trend(self.table, batch_df, self.populations, change_id)


class ThresholdAlerts(StreamJob):
    """Maintains one alert per county and level reached. A late report can change an alert's date or retract it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        populations_df: DataFrame,
        levels: Sequence[int] = ALERT_LEVELS,
    ):
        super().__init__(spark, path)
        self.populations = materialize(populations_df)
        self.levels = levels
        alert_schema = "province_state string, admin2 string, alert_level int, report_date date, total bigint"
        self.totals = DatedTable(
            spark,
            f"{path}/totals",
            f"{COUNTY_DAY_FIELDS}, total bigint",
            key=COUNTY_DAY_KEY,
        )
        self.table = DatedTable(spark, f"{path}/alerts", alert_schema)

    def tables(self) -> list[DatedTable]:
        return [self.table, self.totals]

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_county_reports(filter_not_null(df, "confirmed")).select(
            *COUNTY_DAY_KEY, F.col("confirmed").alias("total")
        )

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        upsert_sums(self.totals, batch_df, change_id, only_repeats=True)
        if not self.table.last_change_id():
            # Initial load: all totals are new and no alerts exist, so skip rescanning the batch for changes.
            self.table.append(
                find_first_crossings(self.totals.read(), self.populations, self.levels),
                change_id,
            )
            return
        with (
            staged(get_first_changed_dates(batch_df)) as first_dates_df,
            staged(
                filter_raw_rows_by_keys(
                    self.table.read(), first_dates_df, COUNTY_KEY, "semi"
                ).join(first_dates_df, list(COUNTY_KEY))
            ) as alerts_df,
        ):
            # A county's totals before its earliest date in the batch are unchanged, so earlier alerts remain valid.
            unaffected_df = alerts_df.filter("report_date < first_date")
            affected_df = alerts_df.filter("report_date >= first_date").drop(
                "first_date"
            )
            crossings_df = find_first_crossings(
                read_county_rows_since(self.totals, first_dates_df),
                self.populations,
                self.levels,
            )
            with staged(
                crossings_df.join(unaffected_df, _ALERT_KEYS, "anti")
            ) as recomputed_df:
                self.table.exchange(
                    find_new_distinct_rows(affected_df, recomputed_df),
                    _ALERT_KEYS,
                    find_new_distinct_rows(recomputed_df, affected_df),
                    change_id,
                )


def stream_county_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Replay the reports as a stream and return county rates, changes and moving averages."""
    tables = Tables(spark, location)
    populations_df = compute_county_populations(tables.census, tables.labels)
    return CountyMetrics(
        spark, new_scratch_path(spark, "county_metrics"), populations_df
    ).replay(tables.reports)


def stream_threshold_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Replay the reports as a stream and return the first date on which each county reached each alert level."""
    tables = Tables(spark, location)
    populations_df = compute_county_populations(tables.census, tables.labels)
    return ThresholdAlerts(
        spark, new_scratch_path(spark, "alerts"), populations_df
    ).replay(tables.reports)

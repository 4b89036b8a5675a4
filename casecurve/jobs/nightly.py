"""End-to-end nightly job: ingest new deliveries, then publish metrics from the report store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from casecurve.columns import COUNT_COLUMNS, COUNTY_KEY, REPORT_KEY
from casecurve.functions.dates import Period
from casecurve.functions.names import METRICS_SUFFIX
from casecurve.jobs.corrections import (
    get_corrected_reports,
    revisions_in_force,
    open_revisions_table,
)
from casecurve.jobs.ingest import DeliveryStore
from casecurve.jobs.publish import Publisher
from casecurve.operators.day_blocks import build_daily_series
from casecurve.operators.key_filter import KeyFilter, key_digest
from casecurve.operators.ranking import max_row_per_key
from casecurve.plans.counts import (
    filter_dated_reports,
    filter_home_country,
    filter_not_null,
)
from casecurve.plans.metrics import compute_published_metrics
from casecurve.plans.population import compute_county_populations
from casecurve.scratch import new_scratch_path
from casecurve.sinks.dated_table import DatedTable
from casecurve.sources.schemas import COUNT_FIELDS, SOURCE_FIELDS
from casecurve.sources.tables import Tables

NIGHTLY_PREFIX = "county" + METRICS_SUFFIX
OPEN_ENDED_PERIOD = Period(date(2020, 4, 1), date.max)
DEMO_RUN_TIME = datetime(2021, 4, 27, 6, 5)


class ReportStore:
    """Stores each report's latest version, deliveries and revision under ``path``.

    Each table keeps the highest-precedence row per key. Loads are therefore idempotent and order-independent,
    and an interrupted load can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        fields = f"report_date date, {SOURCE_FIELDS}, last_update timestamp_ntz, {COUNT_FIELDS}"
        self.reports = DatedTable(spark, f"{path}/reports", fields, key=REPORT_KEY)
        self.deliveries = DeliveryStore(spark, f"{path}/deliveries")
        self.revisions = open_revisions_table(spark, f"{path}/revisions")

    def load(self, inputs: Tables) -> None:
        """Ingest the reports, delivered files and revisions in ``inputs``, which only needs to contain new data."""
        self.reports.fold(
            filter_dated_reports(inputs.reports), _get_latest_reports, only_repeats=True
        )
        self.deliveries.load(inputs.deliveries)
        self.revisions.fold(inputs.revisions, revisions_in_force)

    def corrected(self, period: Period) -> DataFrame:
        """Return the effective row for each source and date in ``period``. Partitions outside it are not read."""
        delivered = self.deliveries.reports.read_period(period).select(
            *self.reports.schema.names
        )
        revisions = self.revisions.read_period(period)
        override_keys = delivered.select(key_digest(REPORT_KEY)).union(
            revisions.select(key_digest(REPORT_KEY))
        )
        # Stored reports are already the latest per key, so only a delivery or revision with that key can override one.
        maybe_overridden, unchanged = KeyFilter.of(
            override_keys, override_keys.count()
        ).split(self.reports.read_period(period), REPORT_KEY)
        return unchanged.select(*REPORT_KEY, *COUNT_COLUMNS).union(
            get_corrected_reports(maybe_overridden.union(delivered), revisions)
        )


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return max_row_per_key(reports, REPORT_KEY, ["last_update", *COUNT_COLUMNS])


def run_nightly(
    inputs: Tables,
    store: ReportStore,
    period: Period,
    publisher: Publisher,
    clock: datetime,
) -> str:
    """Load ``inputs`` into ``store``, publish metrics for every labelled county and return the table name."""
    store.load(inputs)
    daily = build_daily_series(
        filter_not_null(filter_home_country(store.corrected(period)), *COUNTY_KEY),
        COUNTY_KEY,
        COUNT_COLUMNS,
    )
    metrics = compute_published_metrics(
        daily, compute_county_populations(inputs.census, inputs.labels)
    )
    return publisher.publish(metrics, NIGHTLY_PREFIX, clock)


def delivered_reports_publish(
    spark: SparkSession,
    location: str,
    period: Period = OPEN_ENDED_PERIOD,
    clock: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Run the nightly job end to end, publish the result as Parquet and return the registered table."""
    publisher = Publisher.to_folder(spark, new_scratch_path(spark, "published"))
    run_nightly(
        Tables(spark, location),
        ReportStore(spark, new_scratch_path(spark, "store")),
        period,
        publisher,
        clock,
    )
    return (
        publisher.read_registered(NIGHTLY_PREFIX).select("run.dbtable", "*").drop("run")
    )

"""Daily publishing jobs: compute the metrics, write them to a per-run table and register it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, COUNTY_KEY
from casecurve.functions.dates import PUBLICATION_PERIOD, Period
from casecurve.functions.names import METRICS_SUFFIX
from casecurve.operators.day_blocks import build_daily_series
from casecurve.operators.joins import filter_raw_rows_by_keys
from casecurve.plans.counts import (
    PREVIEW_ROWS,
    filter_county_reports,
    aggregate_daily_counts,
    build_preview,
)
from casecurve.plans.metrics import (
    compute_published_metrics,
    aggregate_daily_counts_for_rules,
)
from casecurve.plans.population import (
    METRO_AREA,
    METRO_COUNTIES,
    CountyRule,
    compute_area_populations,
    compute_county_populations,
    compute_populations_for_rules,
)
from casecurve.scratch import new_scratch_path, staged
from casecurve.sinks.catalog import in_catalog
from casecurve.sinks.database import SETTINGS_PREFIX, Database
from casecurve.sinks.registry import DatabaseRegistry, FolderRegistry, Registry, Run
from casecurve.sinks.table_folder import TableFolder
from casecurve.sources.tables import Tables

log = logging.getLogger(__name__)

COUNTS_PREFIX = "county_counts"

# Set this to "folder" to make demo runs publish Parquet instead of a database table.
DEMO_TARGET_SETTING = "spark.casecurve.trial.target"


@dataclass(frozen=True)
class Publisher:
    """Writes each run's output to ``target`` and records completed runs in ``registry``.

    A second run in the same minute appends to the same table, duplicating its rows. With ``once``, the write is
    skipped if the table exists, so a retry with the same ``clock`` is idempotent wherever the first attempt failed.
    """

    target: Database | TableFolder
    registry: Registry
    once: bool = False

    @classmethod
    def to_database(cls, database: Database) -> "Publisher":
        """Create a publisher that keeps its tables and registry in one relational database."""
        return cls(database, DatabaseRegistry(database))

    @classmethod
    def to_folder(cls, spark: SparkSession, path: str) -> "Publisher":
        """Create a publisher that writes Parquet to ``<path>/tables`` and registry entries to ``<path>/registry``."""
        return cls(
            TableFolder(spark, f"{path}/tables"),
            FolderRegistry(spark, f"{path}/registry"),
        )

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Publisher":
        """Create a publisher with an empty scratch target and registry, so that demo runs do not affect readers."""
        if spark.conf.get(DEMO_TARGET_SETTING, None) == "folder":
            return cls.to_folder(spark, new_scratch_path(spark, "published"))
        if database := Database.scratch(spark):
            return cls.to_database(database)
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach, or {DEMO_TARGET_SETTING} to folder"
        )

    def publish(self, df: DataFrame, prefix: str, clock: datetime) -> str:
        """Append ``df`` to the table for the minute of ``clock``, register it on success and return its name."""
        run = Run.at(prefix, clock)
        if not (self.once and self.target.exists(run.dbtable)):
            self.target.append(df, run.dbtable)
        self.registry.register(run)
        log.info("Published %s", run.dbtable)
        return run.dbtable

    def read_registered(self, prefix: str, *, max_runs: int = 1) -> DataFrame:
        """Union a job's latest ``max_runs`` registered tables, adding each registry entry as the struct ``run``."""
        entries = self.registry.runs_of(prefix).take(max_runs)
        if not entries:
            raise LookupError(f"No run of {prefix} is registered")

        def read_with_run_metadata(entry: Row) -> DataFrame:
            run = F.struct(
                *(F.lit(value).alias(name) for name, value in entry.asDict().items())
            )
            return self.target.read(entry.dbtable).withColumn("run", run)

        return reduce(DataFrame.unionByName, map(read_with_run_metadata, entries))


def publish_metro(
    tables: Tables,
    publisher: Publisher,
    clock: datetime,
    period: Period = PUBLICATION_PERIOD,
    area: str = METRO_AREA,
    counties: Sequence[CountyRule] = METRO_COUNTIES,
) -> str:
    """Preview the daily counts of one metro area, then publish its metrics. The reports are scanned only once."""
    populations = compute_populations_for_rules(tables.census, counties)
    with staged(
        aggregate_daily_counts_for_rules(tables.reports, counties, period).join(
            populations, list(COUNTY_KEY), "semi"
        )
    ) as daily:
        build_preview(daily).show(PREVIEW_ROWS, truncate=False)
        return publisher.publish(
            compute_published_metrics(daily, populations), area + METRICS_SUFFIX, clock
        )


def publish_counties(
    tables: Tables,
    publisher: Publisher,
    clock: datetime,
    period: Period = PUBLICATION_PERIOD,
) -> str:
    """Publish the metrics of every labelled county."""
    daily = build_daily_series(
        filter_county_reports(tables.reports, period), COUNTY_KEY, COUNT_COLUMNS
    )
    metrics = compute_published_metrics(
        daily, compute_county_populations(tables.census, tables.labels)
    )
    return publisher.publish(metrics, "counties" + METRICS_SUFFIX, clock)


def publish_area(
    tables: Tables,
    publisher: Publisher,
    clock: datetime,
    period: Period = PUBLICATION_PERIOD,
    *,
    area: str,
) -> str:
    """Publish metrics for the counties matching the rules of ``area`` to a table named after the area."""
    rules = tables.rules.filter(F.col("area") == area)
    with staged(
        compute_area_populations(rules, tables.census, tables.labels).drop("area")
    ) as populations:
        if populations.isEmpty():
            raise LookupError(f"The rules of {area!r} select no labelled county")
        reports = filter_raw_rows_by_keys(
            filter_county_reports(tables.reports, period),
            populations,
            COUNTY_KEY,
            "semi",
        )
        return publisher.publish(
            compute_published_metrics(aggregate_daily_counts(reports), populations),
            area + METRICS_SUFFIX,
            clock,
        )


def publish_areas(
    tables: Tables,
    publisher: Publisher,
    clock: datetime,
    period: Period = PUBLICATION_PERIOD,
) -> str:
    """Publish the metrics of all metro areas in one table. A county appears in every area whose rules match it."""
    daily = aggregate_daily_counts(filter_county_reports(tables.reports, period))
    metrics = compute_published_metrics(
        daily,
        compute_area_populations(tables.rules, tables.census, tables.labels),
        within=["area"],
    )
    return publisher.publish(metrics, "areas" + METRICS_SUFFIX, clock)


def publish_counts(
    tables: Tables,
    publisher: Publisher,
    clock: datetime,
    period: Period = PUBLICATION_PERIOD,
) -> str:
    """Publish the aggregated daily counts of every county in the reports."""
    return publisher.publish(
        aggregate_daily_counts(filter_county_reports(tables.reports, period)),
        COUNTS_PREFIX,
        clock,
    )


def metro_metrics_publish(
    spark: SparkSession,
    location: str,
    period: Period = PUBLICATION_PERIOD,
    database: str | None = None,
) -> DataFrame:
    """Run the main job from catalog to registry for the six metro counties and return the published table.

    Tables that already exist in the catalog ``database`` are reused, so that many runs can share one load.
    """
    tables = in_catalog(
        Tables(spark, location), "county_population", "daily_reports", database=database
    )
    publisher = Publisher.for_trial(spark)
    return publisher.target.read(
        publish_metro(tables, publisher, datetime.now(), period)
    )


def county_metrics_publish(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Run the main job for every labelled county in the country and return the published table."""
    publisher = Publisher.for_trial(spark)
    return publisher.target.read(
        publish_counties(Tables(spark, location), publisher, datetime.now(), period)
    )


def area_metrics_publish(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Run the main job for all metro areas, publish the result as Parquet and return the published table."""
    publisher = Publisher.to_folder(spark, new_scratch_path(spark, "published"))
    return publisher.target.read(
        publish_areas(Tables(spark, location), publisher, datetime.now(), period)
    )

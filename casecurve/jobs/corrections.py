"""Deduplicate resent reports and apply revisions (corrections and withdrawals)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, COUNTY_KEY, REPORT_KEY
from casecurve.functions.dates import month_start
from casecurve.operators.day_blocks import build_daily_series
from casecurve.operators.joins import filter_raw_rows_by_keys
from casecurve.operators.ranking import max_row_per_key
from casecurve.plans.counts import (
    filter_dated_reports,
    filter_home_country,
    filter_not_null,
)
from casecurve.plans.metrics import compute_rate_trend
from casecurve.plans.population import compute_county_populations
from casecurve.scratch import new_scratch_path, staged, write_and_read
from casecurve.sinks.dated_table import DatedTable
from casecurve.sources.schemas import COUNT_FIELDS, SOURCE_FIELDS
from casecurve.sources.tables import Tables

REVISED_REPORT_FIELDS = (
    f"report_date date, {SOURCE_FIELDS}, {COUNT_FIELDS}, revised boolean"
)


def get_latest_versions(reports: DataFrame) -> DataFrame:
    """Return the latest row per source and date, with the number of ``versions``. Higher counts break ties."""
    return max_row_per_key(
        filter_dated_reports(reports),
        REPORT_KEY,
        ["last_update", *COUNT_COLUMNS],
        F.count("*").alias("versions"),
    )


def revisions_in_force(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per report, which may be a withdrawal. The higher revision ID breaks ties."""
    return max_row_per_key(
        revisions,
        REPORT_KEY,
        ["revised_at", "revision_id", "withdrawn", *COUNT_COLUMNS],
    )


def open_revisions_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the table of ``revisions_in_force`` rows at ``path``, which need not exist yet."""
    schema = (
        f"report_date date, {SOURCE_FIELDS}, revision_id bigint, revised_at timestamp_ntz, "
        f"{COUNT_FIELDS}, withdrawn boolean"
    )
    return DatedTable(spark, path, schema, key=REPORT_KEY)


def merge_revisions(table: DatedTable, revisions: DataFrame) -> None:
    """Merge the latest revisions into a report table, replacing the affected month partitions in one commit.

    All existing rows of a revised report are deleted. Unless the report was withdrawn, one row with the new
    counts is inserted, even if the report had no rows before. The merge is idempotent.
    """
    with staged(revisions_in_force(revisions)) as latest_revisions:
        affected_partitions = table.partitions_of(latest_revisions)
        unchanged = filter_raw_rows_by_keys(
            table.read(affected_partitions), latest_revisions, REPORT_KEY, "anti"
        )
        upserts = latest_revisions.filter(~F.col("withdrawn")).withColumns(
            {"revised": F.lit(True), "month": month_start()}
        )
        merged = unchanged.union(
            upserts.hint("rebalance", "month").select(*unchanged.columns)
        )
        # Rows that the join did not shuffle are still clustered by month, like their source files.
        table.replace(affected_partitions, merged, regroup=False)


def load_changed_dates(table: DatedTable, reports: DataFrame) -> None:
    """Overwrite only the dates whose ``reports`` changed since the last load, marking their rows as unrevised.

    Each date's fingerprint is its row count and the sum of its row hashes, which needs a scan but no full shuffle.
    This detects added and rewritten reports regardless of their source files or arrival timestamps.
    """
    dated_reports = filter_dated_reports(reports).select(*REPORT_KEY, *COUNT_COLUMNS)
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    row_hash = F.xxhash64(*dated_reports.columns, *map(F.isnull, dated_reports.columns))
    fingerprints = dated_reports.groupBy("report_date").agg(
        F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20,0)")))
    )
    stored_fingerprints = table.marks()
    changed_fingerprints = {
        day.isoformat(): fingerprint
        for day, fingerprint in fingerprints.collect()
        if stored_fingerprints.get(day.isoformat()) != fingerprint
    }
    if changed_fingerprints:
        affected_partitions = {
            table.partition_of(date.fromisoformat(day)) for day in changed_fingerprints
        }
        is_changed = (
            F.col("report_date").cast("string").isin(list(changed_fingerprints))
        )
        unrevised = dated_reports.filter(is_changed).withColumn("revised", F.lit(False))
        table.replace(
            affected_partitions,
            table.read(affected_partitions).filter(~is_changed).union(unrevised),
            marks=stored_fingerprints | changed_fingerprints,
        )


def assess_revision_impact(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Summarize what ``merge_revisions`` would do per state and month, including the net change in confirmed cases.

    ``idle_withdrawals`` counts withdrawals with no matching report.
    """
    latest_revisions = revisions_in_force(revisions).select(
        *REPORT_KEY, "withdrawn", "confirmed"
    )
    original_counts = filter_dated_reports(reports).select(
        *REPORT_KEY, F.zeroifnull("confirmed").alias("sent")
    )
    revised = (
        latest_revisions.unionByName(original_counts, allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max("withdrawn").alias("withdrawn"),
            F.max("confirmed").alias("confirmed"),
            F.sum("sent").alias("sent"),
        )
        .filter(F.col("withdrawn").isNotNull())
    )
    is_withdrawn = F.col("withdrawn")
    has_original = F.col("sent").isNotNull()
    outcomes = {
        "replaced_reports": ~is_withdrawn & has_original,
        "inserted_reports": ~is_withdrawn & ~has_original,
        "withdrawn_reports": is_withdrawn & has_original,
        "idle_withdrawals": is_withdrawn & ~has_original,
    }
    confirmed_change = F.zeroifnull(
        F.when(~is_withdrawn, F.col("confirmed"))
    ) - F.zeroifnull("sent")
    return revised.groupBy(
        "country_region", "province_state", month_start().alias("month_start")
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items()),
        F.sum(confirmed_change).alias("confirmed_change"),
    )


def get_corrected_reports(dated_reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per source and date: the latest revision if there is one, otherwise the latest report.

    Withdrawn reports are excluded. Revisions rank above reports in a single aggregation, which avoids a join.
    """
    originals = dated_reports.withColumn("withdrawn", F.lit(False))
    versions = originals.unionByName(revisions, allowMissingColumns=True)
    latest = max_row_per_key(
        versions,
        REPORT_KEY,
        ["revised_at", "revision_id", "last_update", *COUNT_COLUMNS, "withdrawn"],
    )
    return latest.filter(~F.col("withdrawn")).select(*REPORT_KEY, *COUNT_COLUMNS)


def latest_report_versions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each source's daily report and return the stored table."""
    latest = get_latest_versions(Tables(spark, location).reports)
    return write_and_read(latest, output or new_scratch_path(spark, "latest_reports"))


def report_revisions_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the changed dates, then merge corrections and withdrawals into the stored reports."""
    tables = Tables(spark, location)
    table = DatedTable(
        spark,
        output or new_scratch_path(spark, "revised_reports"),
        REVISED_REPORT_FIELDS,
    )
    load_changed_dates(table, tables.reports)
    merge_revisions(table, tables.revisions)
    return table.read()


def revision_impact(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the merge, counting the reports it would replace, insert or withdraw per state and month."""
    tables = Tables(spark, location)
    return assess_revision_impact(tables.reports, tables.revisions)


def corrected_county_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Compute county rates, changes and moving averages after deduplicating reports and applying revisions."""
    tables = Tables(spark, location)
    reports = filter_not_null(
        filter_home_country(
            get_corrected_reports(
                filter_dated_reports(tables.reports), tables.revisions
            )
        ),
        *COUNTY_KEY,
    )
    totals = build_daily_series(reports, COUNTY_KEY, ["confirmed"]).withColumnRenamed(
        "confirmed", "total"
    )
    return compute_rate_trend(
        totals, compute_county_populations(tables.census, tables.labels)
    )

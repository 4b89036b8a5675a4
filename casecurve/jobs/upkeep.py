"""Table maintenance: small-file compaction and retention of published tables."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, DATE_PARTITION_COLUMNS
from casecurve.functions.dates import arrived_between, month_start, parse_partition_date
from casecurve.plans.runs import RETENTION_DAYS, compute_table_statuses
from casecurve.scratch import materialize, new_scratch_path
from casecurve.sinks.dated_table import TARGET_FILE_BYTES, DatedTable
from casecurve.sinks.registry import RUN_FIELDS
from casecurve.sources.schemas import COUNT_FIELDS, SOURCE_FIELDS
from casecurve.sources.tables import Tables

DEMO_LOAD_COUNT = 4

_RAW_DATE_COLUMNS = {part: f"raw_{part}" for part in DATE_PARTITION_COLUMNS}


class ReportArchive:
    """Raw reports, including duplicates, partitioned by report month. Invalid dates get their own partition."""

    def __init__(self, spark: SparkSession, path: str):
        fields = (
            f"{SOURCE_FIELDS}, last_update timestamp_ntz, {COUNT_FIELDS}, notes string, "
            "raw_year string, raw_month string, raw_day string, report_date date"
        )
        self.table = DatedTable(spark, path, fields)

    def load(self, reports: DataFrame, load_id: str | None = None) -> None:
        """Append a batch of reports."""
        self.table.append(
            reports.withColumn(
                "report_date", parse_partition_date()
            ).withColumnsRenamed(_RAW_DATE_COLUMNS),
            load_id,
        )

    def read(self) -> DataFrame:
        """Read all reports with their original columns."""
        return (
            self.table.read()
            .drop("report_date")
            .withColumnsRenamed({raw: part for part, raw in _RAW_DATE_COLUMNS.items()})
        )


def compact_reports(
    table: DatedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a report table, release files this run no longer needs and return monthly row and file statistics."""
    sizes_before = table.file_sizes()
    table.compact(target_bytes)
    table.release()
    sizes_after = table.file_sizes()

    def get_file_stats(month: date | None) -> tuple:
        partition = table.partition_of(month)
        return (
            month,
            len(sizes_before[partition]),
            len(sizes_after[partition]),
            sum(sizes_after[partition]),
        )

    aggregates = (
        F.count("*").alias("row_count"),
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
    )
    monthly_totals = materialize(
        table.read().groupBy(month_start().alias("month_start")).agg(*aggregates)
    )
    # There is only one row per calendar month, so collecting to the driver is safe.
    file_stats = table.spark.createDataFrame(
        [
            get_file_stats(month)
            for (month,) in monthly_totals.select("month_start").collect()
        ],
        "month date, files_before bigint, files_after bigint, bytes_after bigint",
    )
    return monthly_totals.join(
        F.broadcast(file_stats), F.col("month").eqNullSafe(F.col("month_start"))
    ).drop("month")


def retire_tables(
    runs: DataFrame, path: str, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Write the ``registry`` without its expired entries under ``path``, then the ``to_drop`` list of tables.

    This order ensures the registry never points readers to a table that is being dropped. No tables are dropped here.
    Returns the result of ``compute_table_statuses``. Rerunning with the same ``runs`` is idempotent.
    """
    statuses = materialize(compute_table_statuses(runs, keep_days))
    should_drop = F.col("status").isin("expired", "orphan")
    for name, condition in (
        ("registry", F.col("registered") & ~should_drop),
        ("to_drop", should_drop),
    ):
        table = DatedTable(
            runs.sparkSession,
            f"{path}/{name}",
            f"{RUN_FIELDS}, area string",
            date_column="date",
        )
        table.replace(table.partitions(), statuses.filter(condition))
    return statuses


def report_store_compaction(
    spark: SparkSession, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Archive the reports in batches by arrival time, compact the archive and return its monthly statistics."""
    reports = Tables(spark, location).reports
    archive = ReportArchive(spark, new_scratch_path(spark, "archive"))
    quantiles = [
        load_index / DEMO_LOAD_COUNT for load_index in range(1, DEMO_LOAD_COUNT)
    ]
    (cutoffs,) = reports.agg(
        F.percentile_approx("last_update", quantiles, accuracy=100)
    ).first()
    for start, end in pairwise([None, *(cutoffs or []), None]):
        archive.load(reports.filter(arrived_between(start, end)))
    return compact_reports(archive.table, target_bytes)


def published_table_retention(
    spark: SparkSession,
    location: str,
    keep_days: int = RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Prune the registry, list the published tables to drop and return every table with its status."""
    statuses = retire_tables(
        Tables(spark, location).runs,
        output or new_scratch_path(spark, "retention"),
        keep_days,
    )
    return statuses.drop("date", "time")

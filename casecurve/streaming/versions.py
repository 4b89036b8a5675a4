"""Streaming jobs that deduplicate reports and track their current revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import DATE_PARTITION_COLUMNS
from casecurve.functions.dates import parse_partition_date
from casecurve.jobs.corrections import revisions_in_force, open_revisions_table
from casecurve.operators.joins import filter_raw_rows_by_keys
from casecurve.operators.key_filter import repeats_combined
from casecurve.scratch import new_scratch_path, staged
from casecurve.sinks.dated_table import DatedTable
from casecurve.sizing import estimate_task_count
from casecurve.sources.schemas import COUNT_FIELDS, SOURCE_FIELDS
from casecurve.sources.tables import Tables
from casecurve.streaming.job import StreamJob


class ReportDedup(StreamJob):
    """Writes each distinct report once, regardless of how late its duplicates arrive.

    Rows without a valid date go to ``quarantine`` with their raw year, month and day values.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        report_fields = f"{SOURCE_FIELDS}, last_update timestamp_ntz, {COUNT_FIELDS}"
        quarantine_schema = f"rejected_on date, raw_year string, raw_month string, raw_day string, {report_fields}, notes string"
        self.table = DatedTable(
            spark, f"{path}/reports", f"report_date date, {report_fields}"
        )
        self.quarantine = DatedTable(
            spark, f"{path}/quarantine", quarantine_schema, date_column="rejected_on"
        )

    def tables(self) -> list[DatedTable]:
        return [self.table, self.quarantine]

    def prepare(self, df: DataFrame) -> DataFrame:
        rename_map = {name: f"raw_{name}" for name in DATE_PARTITION_COLUMNS}
        return df.withColumn("report_date", parse_partition_date()).withColumnsRenamed(
            rename_map
        )

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        has_valid_date = F.col("report_date").isNotNull()
        self.quarantine.append(
            batch_df.filter(~has_valid_date).withColumn(
                "rejected_on", F.current_date()
            ),
            change_id,
        )
        columns = self.table.schema.names
        with (
            repeats_combined(
                batch_df.filter(has_valid_date).select(*columns),
                columns,
                lambda df: df.distinct(),
            ) as deduplicated_df,
            staged(deduplicated_df) as reports_df,
            staged(self.table.read_matching(reports_df, columns)) as existing_df,
        ):
            new_reports_df = filter_raw_rows_by_keys(
                reports_df, existing_df, columns, "anti"
            )
            self.table.append(
                new_reports_df, change_id, regroup=estimate_task_count(reports_df) == 1
            )


class CurrentRevisions(StreamJob):
    """Maintains the current revision of each report.

    Withdrawals are stored as tombstones and hidden from readers. Otherwise an older revision that arrives
    out of order would restore a withdrawn report.
    """

    input_table = "report_revisions"
    arrival_column = "revised_at"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = open_revisions_table(spark, f"{path}/revisions")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*self.table.schema.names)

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        self.table.fold(batch_df, revisions_in_force, change_id)

    def result(self) -> DataFrame:
        return self.table.read().filter(~F.col("withdrawn")).drop("withdrawn")


def stream_report_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Replay the reports as a stream and return them deduplicated."""
    return ReportDedup(spark, new_scratch_path(spark, "distinct_reports")).replay(
        Tables(spark, location).reports
    )


def stream_current_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Replay the revisions as a stream and return the current revision of each report."""
    return CurrentRevisions(spark, new_scratch_path(spark, "revisions")).replay(
        Tables(spark, location).revisions
    )

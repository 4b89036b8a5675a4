"""Streaming jobs for additive aggregates, where each micro-batch is added to the stored sums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, COUNTY_DAY_KEY
from casecurve.functions.dates import is_late, parse_partition_date
from casecurve.plans.counts import (
    filter_county_reports,
    filter_home_country,
    filter_not_null,
)
from casecurve.scratch import new_scratch_path
from casecurve.sinks.dated_table import DatedTable
from casecurve.sources.schemas import COUNT_FIELDS, COUNTY_DAY_FIELDS
from casecurve.sources.tables import Tables
from casecurve.streaming.job import StreamJob

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"


def upsert_sums(
    table: DatedTable, df: DataFrame, change_id: str, *, only_repeats: bool = False
) -> None:
    """Upsert ``df`` into ``table``, summing every non-key column by key."""
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    table.fold(
        df,
        lambda combined_df: combined_df.groupBy(*table.key).agg(*sum_exprs),
        change_id,
        only_repeats=only_repeats,
    )


class DailyCounts(StreamJob):
    """Maintains the summed counts and the number of reports per county and date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{COUNTY_DAY_FIELDS}, {COUNT_FIELDS}, report_rows bigint"
        self.table = DatedTable(spark, f"{path}/counts", schema, key=COUNTY_DAY_KEY)

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_county_reports(df).select(
            *COUNTY_DAY_KEY, *COUNT_COLUMNS, F.lit(1).alias("report_rows")
        )

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        upsert_sums(self.table, batch_df, change_id, only_repeats=True)


class ArrivalWindows(StreamJob):
    """Counts each state's total, late and empty reports in 24-hour windows that slide every six hours."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "window_start timestamp_ntz, window_end timestamp_ntz, province_state string, "
            "report_rows bigint, late_rows bigint, empty_rows bigint"
        )
        key_columns = ["window_start", "window_end", "province_state"]
        self.table = DatedTable(
            spark,
            f"{path}/windows",
            schema,
            date_column="window_start",
            key=key_columns,
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        timestamped_df = filter_not_null(
            filter_home_country(df), "last_update"
        ).withColumn("report_date", parse_partition_date())
        is_empty = F.coalesce(*COUNT_COLUMNS).isNull()
        return timestamped_df.select(
            "province_state",
            "last_update",
            is_late().alias("late"),
            is_empty.alias("empty"),
        )

    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        # Pre-aggregate per slide interval, so the counts rather than the raw reports are expanded into four windows.
        count_exprs = {
            "report_rows": F.count("*"),
            "late_rows": F.count_if("late"),
            "empty_rows": F.count_if("empty"),
        }
        slide_counts_df = batch_df.groupBy(
            F.window("last_update", WINDOW_SLIDE)["start"].alias("slide"),
            "province_state",
        ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        window_counts_df = slide_counts_df.withColumn(
            "window", F.window("slide", WINDOW_LENGTH, WINDOW_SLIDE)
        ).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "province_state",
            *count_exprs,
        )
        upsert_sums(self.table, window_counts_df, change_id)


def stream_daily_counts(spark: SparkSession, location: str) -> DataFrame:
    """Replay the reports as a stream and return daily sums per county."""
    return DailyCounts(spark, new_scratch_path(spark, "daily_counts")).replay(
        Tables(spark, location).reports
    )


def stream_arrival_windows(spark: SparkSession, location: str) -> DataFrame:
    """Replay the reports as a stream and return sliding-window counts of total, late and empty reports per state."""
    return ArrivalWindows(spark, new_scratch_path(spark, "arrivals")).replay(
        Tables(spark, location).reports
    )

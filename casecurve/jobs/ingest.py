"""Parse delivered CSV files into typed report rows, quarantining invalid files and lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNT_COLUMNS, SOURCE_KEY
from casecurve.functions.dates import date_partition_values, parse_partition_date
from casecurve.operators.ranking import max_row_per_key
from casecurve.plans.counts import compute_county_totals
from casecurve.plans.metrics import compute_rate_trend
from casecurve.plans.population import compute_county_populations
from casecurve.scratch import materialize, new_scratch_path, staged
from casecurve.sinks.dated_table import DatedTable
from casecurve.sources.csv_text import parse_csv_text
from casecurve.sources.schemas import COUNT_FIELDS, SOURCE_FIELDS
from casecurve.sources.tables import Tables

# File names end with the report date, as MM-DD-YYYY.csv.
_FILE_DATE_PATTERN = r"([0-9]{2})-([0-9]{2})-([0-9]{4})\.csv\z"

# Up to 18 digits always fit in a bigint.
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"

_DELIVERY_COLUMNS = ("file_id", "file_name", "received_at")
_DELIVERY_FIELDS = "file_id bigint, file_name string, received_at timestamp_ntz"


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per non-empty data line and one per invalid file. ``reason`` is null for valid lines."""
    file_error = F.when(F.col("report_date").isNull(), "no_date_in_name").when(
        F.zeroifnull(F.octet_length("csv_text")) == 0, "empty_file"
    )
    files = _with_file_name_date(deliveries.select(*_DELIVERY_COLUMNS, "csv_text"))
    lines = parse_csv_text(
        files.filter(file_error.isNull()), "csv_text", (*SOURCE_KEY, *COUNT_COLUMNS)
    )
    has_invalid_count = reduce(
        or_, (~F.col(column).rlike(_INTEGER_PATTERN) for column in COUNT_COLUMNS)
    )
    typed_lines = lines.withColumns(
        {
            "reason": F.coalesce("reason", F.when(has_invalid_count, "bad_count")),
            **{column: F.col(column).try_cast("bigint") for column in COUNT_COLUMNS},
        }
    )
    invalid_files = files.filter(file_error.isNotNull()).select(
        *_DELIVERY_COLUMNS, file_error.alias("reason")
    )
    return typed_lines.unionByName(invalid_files, allowMissingColumns=True)


def get_delivered_reports(deliveries: DataFrame) -> DataFrame:
    """Return the valid lines of the latest delivery per file name, in the ``daily_reports`` schema minus ``notes``."""
    # Materialize first, or Spark would push downstream filters into the parsing and re-split every line per filter.
    lines = materialize(
        parse_deliveries(
            deliveries.join(_get_latest_deliveries(deliveries), "file_id", "semi")
        )
    )
    return lines.filter(F.col("reason").isNull()).select(
        *SOURCE_KEY,
        F.col("received_at").alias("last_update"),
        *COUNT_COLUMNS,
        *(
            value.alias(part)
            for part, value in date_partition_values(F.col("report_date")).items()
        ),
    )


def summarize_feed_quality(deliveries: DataFrame) -> DataFrame:
    """Count parse outcomes per ``feed`` (the folder part of the file name), including superseded deliveries."""
    is_line = F.col("line").isNotNull()
    is_invalid = F.col("reason").isNotNull()
    outcomes = {
        "unusable_files": is_invalid & ~is_line,
        "good_lines": is_line & ~is_invalid,
        "bad_lines": is_line & is_invalid,
    }
    # Add one row per delivery with a null line and reason, so that header-only files are counted.
    combined = parse_deliveries(deliveries).unionByName(
        deliveries.select("file_name"), allowMissingColumns=True
    )
    return combined.groupBy(
        F.regexp_replace("file_name", r"/?[^/]*\z", "").alias("feed")
    ).agg(
        F.count_if(~is_line & ~is_invalid).alias("deliveries"),
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items()),
    )


class DeliveryStore:
    """Target tables for ingested deliveries, stored under ``path``.

    ``reports`` holds the valid lines of the latest delivery per file name, ``quarantine`` holds the invalid lines
    and files of every loaded delivery, and ``ledger`` records which deliveries have been loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        report_schema = (
            f"file_id bigint, file_name string, report_date date, {SOURCE_FIELDS}, {COUNT_FIELDS}, "
            "last_update timestamp_ntz"
        )
        quarantine_schema = (
            f"{_DELIVERY_FIELDS}, line_number int, line string, reason string"
        )
        self.reports = DatedTable(spark, f"{path}/reports", report_schema, by_day=True)
        self.quarantine = DatedTable(
            spark, f"{path}/quarantine", quarantine_schema, date_column="received_at"
        )
        self.ledger = DatedTable(
            spark, f"{path}/ledger", _DELIVERY_FIELDS, date_column="received_at"
        )

    def load(self, deliveries: DataFrame) -> None:
        """Load the latest delivery per file name if not yet loaded, replacing the one it supersedes.

        The ledger is written last and the earlier steps replace rows by key, so an interrupted load is safe to retry.
        """
        loaded = self.ledger.read()
        latest = _get_latest_deliveries(
            deliveries.select(*_DELIVERY_COLUMNS).unionByName(loaded)
        )
        with (
            staged(latest.join(loaded, "file_id", "left_anti")) as new_deliveries,
            staged(
                parse_deliveries(deliveries.join(new_deliveries, "file_id", "semi"))
            ) as parsed,
        ):
            is_valid = F.col("reason").isNull()
            files_to_replace = _with_file_name_date(new_deliveries).filter(
                F.col("report_date").isNotNull()
            )
            reports = parsed.filter(is_valid).withColumn(
                "last_update", F.col("received_at")
            )
            self.reports.exchange(files_to_replace, ["file_name"], reports)
            self.quarantine.exchange(
                new_deliveries, ["file_id"], parsed.filter(~is_valid)
            )
            self.ledger.append(new_deliveries)


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return max_row_per_key(deliveries, ["file_name"], ["received_at", "file_id"])


def _with_file_name_date(deliveries: DataFrame) -> DataFrame:
    capture_groups = {"month": 1, "day": 2, "year": 3}
    date_parts = {
        part: F.regexp_extract("file_name", _FILE_DATE_PATTERN, group)
        for part, group in capture_groups.items()
    }
    return (
        deliveries.withColumns(date_parts)
        .withColumn("report_date", parse_partition_date())
        .drop(*date_parts)
    )


def report_files_ingest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered CSV files and return the stored report rows."""
    store = DeliveryStore(spark, output or new_scratch_path(spark, "deliveries"))
    store.load(Tables(spark, location).deliveries)
    return store.reports.read().drop("file_name", "last_update")


def metrics_with_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Compute county rates, changes and moving averages over the union of the reports and delivered files."""
    tables = Tables(spark, location)
    reports = tables.reports.unionByName(
        get_delivered_reports(tables.deliveries), allowMissingColumns=True
    )
    return compute_rate_trend(
        compute_county_totals(reports),
        compute_county_populations(tables.census, tables.labels),
    )


def delivery_quality(spark: SparkSession, location: str) -> DataFrame:
    """Count the valid lines, invalid lines and invalid files per feed."""
    return summarize_feed_quality(Tables(spark, location).deliveries)

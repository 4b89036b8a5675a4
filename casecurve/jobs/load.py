"""Jobs over the raw tables: catalog loading, validation, the population rollup and extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import (
    COUNT_COLUMNS,
    COUNTY_KEY,
    DATE_PARTITION_COLUMNS,
    SOURCE_KEY,
)
from casecurve.functions.dates import parse_partition_date
from casecurve.functions.names import is_blank
from casecurve.operators.joins import filter_raw_rows_by_keys
from casecurve.plans.counts import HOME_COUNTRY, filter_home_country
from casecurve.plans.population import (
    compute_area_populations,
    aggregate_census_by_label,
    find_unlabelled_names,
)
from casecurve.scratch import materialize, new_scratch_path, write_and_read
from casecurve.sinks.catalog import load_table, scratch_database
from casecurve.sources.schemas import validate_schema
from casecurve.sources.tables import CATALOG_SCHEME, Tables

log = logging.getLogger(__name__)


def summarize_partitions(reports: DataFrame) -> DataFrame:
    """Return one row per report partition with its date (null if invalid), row count and summed counts."""
    # Date parts are never null in the source, but a partitioned table reads empty strings back as null.
    partition_cols = (
        F.coalesce(part, F.lit("")).alias(part) for part in DATE_PARTITION_COLUMNS
    )
    totals = reports.groupBy(*partition_cols).agg(
        F.count("*").alias("row_count"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return totals.select(
        *DATE_PARTITION_COLUMNS,
        parse_partition_date().alias("report_date"),
        "row_count",
        *COUNT_COLUMNS,
    )


def flag_invalid_reports(reports: DataFrame) -> DataFrame:
    """Add ``report_date`` and a ``reason`` column naming the first failed check, or null for valid reports."""
    in_home_country = F.col("country_region") == HOME_COUNTRY
    reason = (
        F.when(F.col("report_date").isNull(), "bad_date")
        .when(is_blank("country_region"), "no_country")
        .when(
            in_home_country & (is_blank("province_state") | is_blank("admin2")),
            "no_county",
        )
        .when(F.coalesce(*COUNT_COLUMNS).isNull(), "no_counts")
        .when(F.least(*COUNT_COLUMNS) < 0, "negative_count")
    )
    return reports.withColumn("report_date", parse_partition_date()).withColumn(
        "reason", reason
    )


def validate_reports(reports: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the reports in one pass to ``outcome=accepted`` and ``outcome=quarantined`` partitions in a new folder.

    Returns the stored accepted and quarantined rows. A missing or mistyped column raises ``SchemaError`` before
    anything is written.
    """
    validate_schema(reports, "daily_reports", optional=("notes",))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    stored = write_and_read(
        flag_invalid_reports(reports).withColumn("outcome", outcome),
        output,
        partition_by=["outcome"],
    )
    is_accepted = F.col("outcome") == "accepted"
    return stored.filter(is_accepted).drop("outcome", "reason"), stored.filter(
        ~is_accepted
    ).drop("outcome", "report_date")


def extract_reports(
    reports: DataFrame, counties: DataFrame, year: str = "2020", after_month: int = 3
) -> DataFrame:
    """Return the raw reports for ``counties`` in the months of ``year`` after ``after_month``, keeping duplicates.

    Filters on partition values rather than parsed dates, so the extract also includes invalid dates.
    """
    month = F.when(
        F.col("month").rlike(r"\A[0-9]{1,2}\z"), F.col("month").try_cast("int")
    )
    period_reports = filter_home_country(reports).filter(
        (F.col("year") == year) & (month > after_month)
    )
    extract = period_reports.select(
        *DATE_PARTITION_COLUMNS,
        *COUNTY_KEY,
        "site",
        "last_update",
        *COUNT_COLUMNS,
        "notes",
    )
    return filter_raw_rows_by_keys(extract, counties, COUNTY_KEY, "semi")


def catalog_reports_load(
    spark: SparkSession, location: str, database: str | None = None
) -> DataFrame:
    """Load the reports into a partitioned catalog table and return a summary of each partition."""
    database = database or scratch_database(spark)
    load_table(Tables(spark, location).reports, database, "daily_reports")
    return summarize_partitions(Tables(spark, CATALOG_SCHEME + database).reports)


def report_validation(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Split the raw reports into valid and quarantined rows, and return the quarantined rows."""
    reports = Tables(spark, location).read_as_stored("daily_reports")
    _, quarantined = validate_reports(
        reports, output or new_scratch_path(spark, "validated")
    )
    return quarantined.select(
        *DATE_PARTITION_COLUMNS, *SOURCE_KEY, "last_update", *COUNT_COLUMNS, "reason"
    )


def label_rollup(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the county population table and a separate table of unlabelled census names."""
    tables = Tables(spark, location)
    output = output or new_scratch_path(spark, "population")
    unlabelled = write_and_read(
        find_unlabelled_names(tables.census, tables.labels), f"{output}/unlabelled"
    )
    if unlabelled_count := unlabelled.count():
        log.warning(
            "%d census names have no label; they are listed in %s/unlabelled",
            unlabelled_count,
            output,
        )
    return write_and_read(
        aggregate_census_by_label(tables.census, tables.labels), f"{output}/counties"
    )


def area_report_extract(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the raw reports in the publication period for all counties that match an area rule."""
    tables = Tables(spark, location)
    counties = materialize(
        compute_area_populations(tables.rules, tables.census, tables.labels)
        .select(*COUNTY_KEY)
        .distinct()
    )
    return write_and_read(
        extract_reports(tables.reports, counties),
        output or new_scratch_path(spark, "extract"),
    )

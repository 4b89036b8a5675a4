"""Standardize place names so that reports are attributed to the right county regardless of spelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import (
    COUNT_COLUMNS,
    COUNTY_KEY,
    DATE_PARTITION_COLUMNS,
    LOCATION_KEY,
    SOURCE_KEY,
)
from casecurve.operators.joins import Lookup
from casecurve.plans.counts import HOME_COUNTRY, filter_not_null
from casecurve.scratch import materialize, new_scratch_path, write_and_read
from casecurve.sources.tables import Tables

_NORMALIZED_COLUMNS = [f"folded_{name}" for name in LOCATION_KEY]


def folded_name(name: str) -> Column:
    """Normalize a name column: trim spaces, convert to Unicode NFC and lowercase.

    Spark has no built-in NFC function, so this calls its bundled ICU library. Deduplicate the names before applying it.
    """
    nfc_name = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.trim(name),
        F.lit(False),
    )
    return F.when(F.isnotnull(name), F.lower(nfc_name))


def find_name_repairs(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each misspelled location in the reports to its ``standard`` names.

    A location is repaired if its normalized names match a single labelled county, or if they match several and its
    county key equals one of them exactly.
    """

    def normalize_locations(locations: DataFrame) -> DataFrame:
        distinct = materialize(
            filter_not_null(locations, *LOCATION_KEY).select(*LOCATION_KEY).distinct()
        )
        return materialize(
            distinct.withColumns(
                dict(
                    zip(
                        _NORMALIZED_COLUMNS, map(folded_name, LOCATION_KEY), strict=True
                    )
                )
            )
        )

    counties = normalize_locations(
        labels.withColumns(
            {"country_region": F.lit(HOME_COUNTRY), "province_state": F.col("stname")}
        )
    )
    names = F.struct(*LOCATION_KEY)
    unique_matches = counties.groupBy(*_NORMALIZED_COLUMNS).agg(
        F.when(F.count("*") == 1, F.min(names)).alias("only")
    )
    exact_matches = counties.select(*COUNTY_KEY, names.alias("exact"))
    matched = (
        normalize_locations(reports)
        .join(unique_matches, _NORMALIZED_COLUMNS)
        .join(exact_matches, list(COUNTY_KEY), "left")
    )
    return matched.select(
        *LOCATION_KEY, F.coalesce("exact", "only").alias("standard")
    ).filter(F.col("standard") != names)


def repair_names(reports: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the mappings from ``find_name_repairs`` to all reports and add a ``repaired`` flag."""
    joined = Lookup.store(find_name_repairs(reports, labels)).join(
        reports, LOCATION_KEY
    )
    repaired_columns = {
        name: F.coalesce(F.col("standard")[name], name) for name in LOCATION_KEY
    }
    return joined.withColumns(
        {**repaired_columns, "repaired": F.isnotnull("standard")}
    ).drop("standard")


def report_name_repair(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the reports with mended place names as ``daily_reports.parquet`` in a folder; returns them as stored."""
    tables = Tables(spark, location)
    target = Tables(spark, output or new_scratch_path(spark, "repaired"))
    stored = write_and_read(
        repair_names(tables.reports, tables.labels), target.path("daily_reports")
    )
    return stored.select(
        *DATE_PARTITION_COLUMNS,
        *SOURCE_KEY,
        "last_update",
        *COUNT_COLUMNS,
        "notes",
        "repaired",
    )

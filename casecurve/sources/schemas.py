"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_FIELDS = (
    "country_region string, province_state string, admin2 string, site string"
)
COUNT_FIELDS = "confirmed bigint, deaths bigint, recovered bigint"
COUNTY_DAY_FIELDS = "province_state string, admin2 string, report_date date"

SCHEMAS = {
    "daily_reports": (
        f"{SOURCE_FIELDS}, last_update timestamp_ntz, {COUNT_FIELDS}, notes string, "
        "year string, month string, day string"
    ),
    "county_population": "ctyname string, stname string, sumlev int, census2010pop bigint, popestimate2019 bigint",
    "county_labels": "ctyname string, stname string, admin2 string",
    "area_rules": "area string, stname string, fragment string",
    "county_merges": "admin2 string, stname string, merged_into string",
    "county_borders": "admin2 string, stname string, neighbor_admin2 string, neighbor_stname string",
    "report_revisions": (
        f"revision_id bigint, report_date date, {SOURCE_FIELDS}, withdrawn boolean, {COUNT_FIELDS}, "
        "revised_at timestamp_ntz, reason string"
    ),
    "report_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "job_runs": "run_id bigint, area string, run_at timestamp_ntz, saved boolean, error_text string",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has the wrong type."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def validate_schema(df: DataFrame, table: str, optional: tuple[str, ...] = ()) -> None:
    """Validate ``df`` against the table's schema, raising a single ``SchemaError`` that lists all mismatches.

    Extra columns are allowed, and ``optional`` columns may be missing.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            if field.name not in optional:
                errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")

"""Tests for loading and validating raw tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from casecurve.columns import DATE_PARTITION_COLUMNS
from casecurve.jobs.load import label_rollup, report_validation, validate_reports
from casecurve.sources.schemas import SchemaError
from tests.support import assert_rows_equal, day, make_df, make_report


def test_sql_binds_parameters_containing_apostrophes(odd):
    statement = "SELECT popestimate2019 FROM {county_population} WHERE ctyname = :name"
    assert_rows_equal(odd.sql(statement, name="Prince George's County"), [(7_001,)])


def test_union_of_accepted_and_quarantined_rows_equals_input(odd, tmp_path):
    accepted_df, quarantined_df = validate_reports(odd.reports, str(tmp_path / "out"))
    assert_rows_equal(
        accepted_df.select(*odd.reports.columns).union(
            quarantined_df.select(*odd.reports.columns)
        ),
        odd.reports,
    )
    assert accepted_df.filter("report_date IS NULL").isEmpty()
    reasons = ["bad_date", "no_country", "no_county", "no_counts", "negative_count"]
    assert_rows_equal(quarantined_df.select("reason").distinct(), zip(reasons))


def test_validation_reports_all_schema_errors_before_writing(spark, tmp_path):
    reports = (
        make_df("daily_reports", [make_report(day(0), 1)])
        .drop("admin2")
        .withColumn("deaths", F.lit("1"))
    )
    reports.write.parquet(str(tmp_path / "daily_reports.parquet"))
    with pytest.raises(
        SchemaError, match="admin2 is missing; deaths is string, not bigint"
    ):
        report_validation(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_validation_preserves_partition_values_as_strings(spark, tmp_path):
    reports = make_df(
        "daily_reports", [make_report(day(0), 1), make_report(day(0), 1, day="31")]
    )
    reports.write.parquet(
        str(tmp_path / "daily_reports.parquet"),
        partitionBy=list(DATE_PARTITION_COLUMNS),
    )
    quarantined_df = report_validation(spark, str(tmp_path))
    assert_rows_equal(
        quarantined_df.select(*DATE_PARTITION_COLUMNS, "reason"),
        [("2020", "04", "31", "bad_date")],
    )


def test_validation_does_not_overwrite_existing_output_folder(odd, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(AnalysisException, match="already exists"):
        validate_reports(odd.reports, str(tmp_path))
    assert list(tmp_path.iterdir()) == [tmp_path / "precious"]


def test_label_rollup_reports_unlabelled_names(spark, odd, tmp_path, caplog):
    counties_df = label_rollup(spark, odd.location, str(tmp_path))
    unlabelled_df = spark.read.parquet(str(tmp_path / "unlabelled"))
    assert "6 census names have no label" in caplog.text
    assert (
        sum(
            row.census_rows
            for row in [*counties_df.collect(), *unlabelled_df.collect()]
        )
        == odd.census.count()
    )

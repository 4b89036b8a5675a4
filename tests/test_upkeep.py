"""Test that compaction, retention and name repair are correct and idempotent."""

from math import ceil

import pytest
from pyspark.sql import functions as F

from casecurve.folders import HadoopFolder
from casecurve.jobs.name_repair import repair_names, report_name_repair
from casecurve.jobs.upkeep import (
    ReportArchive,
    compact_reports,
    report_store_compaction,
    retire_tables,
)
from casecurve.sinks.dated_table import DatedTable, read_dated_table
from casecurve.sources.tables import Tables
from casecurve.specs import prepend_shared_ctes
from tests.support import (
    Outage,
    assert_matches_sql,
    assert_rows_equal,
    day,
    fail,
    make_df,
    make_report,
    write_tables,
)
from tests.test_worked_examples import TABLES


def test_compaction_recovers_from_failure_preserves_rows_and_is_idempotent(
    spark, odd, tmp_path, monkeypatch
):
    archive = ReportArchive(spark, str(tmp_path))
    single_report_df = make_df("daily_reports", [make_report(day(999), 1)])
    for bucket in range(3):
        archive.load(
            odd.reports.filter(F.pmod(F.hash("confirmed"), F.lit(3)) == bucket)
        )
    archive.load(single_report_df)
    table = archive.table
    folders_before = archive.table.folders()
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(HadoopFolder, "create_text", fail)
        compact_reports(table)
    assert table.folders() == folders_before

    for month_stats in compact_reports(table, target_bytes=16_000).collect():
        assert (
            0
            < month_stats.files_after
            <= min(month_stats.files_before, ceil(month_stats.bytes_after / 8_000))
        )
    assert_rows_equal(archive.read(), odd.reports.union(single_report_df))
    assert table.folders([table.partition_of(day(999))])[0] in folders_before
    assert table.unused_folders() == []
    folders_after = table.folders()
    compact_reports(table, target_bytes=16_000)
    assert folders_before != folders_after == table.folders()


def test_compacted_monthly_totals_match_input(spark, odd):
    monthly_stats = report_store_compaction(spark, odd.location)
    expected_sql = prepend_shared_ctes("""
        SELECT date_trunc('month', report_date)::DATE AS month_start, count(*) AS row_count,
            sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered
        FROM all_reports GROUP BY ALL
    """)
    assert_matches_sql(
        monthly_stats.drop("files_before", "files_after", "bytes_after"),
        expected_sql,
        odd,
    )
    assert_rows_equal(
        monthly_stats.agg(F.max("files_before") > 1, F.max("files_after")), [(True, 1)]
    )


def test_registry_is_pruned_before_drop_list_is_written(spark, tmp_path, monkeypatch):
    def fail_after_registry_commit(table, *args):
        return (
            fail()
            if list(tmp_path.glob("registry/snapshots/*.json"))
            else original_replace(table, *args)
        )

    def read_dates(table_name):
        return sorted(
            row.date[5:]
            for row in read_dated_table(spark, f"{tmp_path}/{table_name}").collect()
        )

    runs = make_df("job_runs", TABLES["job_runs"])
    original_replace = DatedTable.replace
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(DatedTable, "replace", fail_after_registry_commit)
        retire_tables(runs, str(tmp_path))
    assert read_dates("registry") == ["04-02"]
    assert not (tmp_path / "to_drop").exists()
    for _ in range(2):
        retire_tables(runs, str(tmp_path))
        assert (read_dates("registry"), read_dates("to_drop")) == (
            ["04-02"],
            ["04-01", "05-01"],
        )


def test_names_are_repaired_only_for_unambiguous_county_matches(spark, tmp_path):
    cases = {
        (" us", "VIRGINIA ", "doña ana"): ("US", "Virginia", "Doña Ana"),
        ("us", "Virginia", "DeKalb"): ("US", "Virginia", "DeKalb"),
        ("US", "virginia", "DeKalb"): None,
        ("US", "Virginia", "DEKALB"): None,
        ("US", "Virginia", "Dona Ana"): None,
        ("US", "Virginia", "Doña Ana"): None,
        ("US", "Virginia", None): None,
        ("Peru", "Virginia", "Doña Ana"): None,
    }
    inputs = write_tables(
        tmp_path / "in",
        daily_reports=[
            (*raw_names, None, None, n, *[None] * 3, "2020", "13", "1")
            for n, raw_names in enumerate(cases)
        ],
        county_labels=[
            (name, "Virginia", name)
            for name in ("Doña Ana", "Doña Ana", "DeKalb", "Dekalb")
        ],
    )
    repaired_df = report_name_repair(spark, inputs.location, str(tmp_path))
    expected = [
        (*(repaired_names or raw_names), n, bool(repaired_names))
        for n, (raw_names, repaired_names) in enumerate(cases.items())
    ]
    assert_rows_equal(
        repaired_df.select(
            "country_region", "province_state", "admin2", "confirmed", "repaired"
        ),
        expected,
    )
    assert (
        repair_names(Tables(spark, str(tmp_path)).reports, inputs.labels)
        .filter("repaired")
        .isEmpty()
    )

"""Test that incremental table updates match a full recomputation."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from casecurve.folders import HadoopFolder
from casecurve.jobs.corrections import (
    REVISED_REPORT_FIELDS,
    merge_revisions,
    report_revisions_merge,
)
from casecurve.jobs.refresh import (
    CASE_TREND_FIELDS,
    backfill_month,
    refresh_until,
    open_rate_trend_table,
    refresh_rate_trend,
)
from casecurve.plans.counts import compute_county_totals, filter_dated_reports
from casecurve.plans.metrics import compute_case_trend, compute_rate_trend
from casecurve.sinks.dated_table import DatedTable
from casecurve.specs import load_spec_sql
from tests.support import (
    Outage,
    assert_matches_sql,
    assert_rows_equal,
    day,
    fail,
    make_df,
    measured_work,
    make_report,
    write_tables,
)


@pytest.fixture
def populations():
    rows = [("Virginia", name, 30_001) for name in ("Fairfax", "Sparse")]
    return make_df("province_state string, admin2 string, population bigint", rows)


@pytest.fixture
def table(spark, tmp_path):
    return open_rate_trend_table(spark, str(tmp_path))


def assert_table_up_to_date(table, reports, populations):
    assert_rows_equal(
        table.read(),
        compute_rate_trend(
            compute_county_totals(make_df("daily_reports", reports)), populations
        ),
    )


def test_late_report_updates_following_rows_and_rewrites_only_affected_partitions(
    table, populations
):
    reports = [make_report(day(offset), offset**2) for offset in range(130)]
    late_may_report = reports.pop(58)
    refresh_rate_trend(table, make_df("daily_reports", reports), populations, "1")
    folders_before = {month: table.folders([month]) for month in table.partitions()}

    for _ in range(2):
        refresh_rate_trend(
            table, make_df("daily_reports", [late_may_report]), populations, "2"
        )
    assert_table_up_to_date(table, [*reports, late_may_report], populations)
    rewritten = [
        month
        for month, folders in folders_before.items()
        if table.folders([month]) != folders
    ]
    assert rewritten == ["year=2020/month=05", "year=2020/month=06"]


def test_refresh_looks_back_several_months_for_sparse_county(table, populations):
    history = [
        make_report(day(offset), offset**2, "Sparse") for offset in range(0, 250, 20)
    ]
    history += [make_report(day(offset), offset) for offset in range(250)]
    new_reports = [
        make_report(day(245), 70_000, "Sparse"),
        make_report(day(250), 300),
        make_report(day(250), 1, "Unlabelled"),
    ]
    for load_id, load in enumerate([history, new_reports, []]):
        refresh_rate_trend(
            table, make_df("daily_reports", load), populations, str(load_id)
        )
    assert_table_up_to_date(table, history + new_reports, populations)


def test_refresh_handles_out_of_order_loads(table, populations):
    rng = Random(11)
    totals = [None, -5, 40, 900]
    counties = ["Fairfax", "Sparse"]
    loads = [
        [
            make_report(
                day(rng.randrange(*day_range)), rng.choice(totals), rng.choice(counties)
            )
            for _ in range(40)
        ]
        for day_range in ((100, 200), (-40, 20), (150, 330), (-40, 330))
    ]
    for load_id, load in enumerate(loads):
        refresh_rate_trend(
            table, make_df("daily_reports", load), populations, str(load_id)
        )
    assert_table_up_to_date(table, [row for load in loads for row in load], populations)


def test_refresh_materializes_load_only_once(table, populations, tmp_path):
    history = [
        make_report(day(0), None),
        make_report(day(1), None),
        make_report(day(2), 5),
    ]
    load = [
        make_report(day(offset), offset if offset % 2 else None)
        for offset in range(900)
    ]
    load += [load[1], make_report(day(3), 7, None)]
    refresh_rate_trend(table, make_df("daily_reports", history), populations, "1")
    with measured_work(tmp_path) as metrics:
        refresh_rate_trend(
            table,
            write_tables(tmp_path / "load", daily_reports=load).reports,
            populations,
            "2",
        )
    assert metrics["read_rows"] < 6.5 * len(load)
    assert_table_up_to_date(table, history + load, populations)


def test_refresh_until_resumes_from_last_committed_load(
    table, populations, monkeypatch
):
    rows = [
        make_report(day(0), 1, last_update=None),
        *(make_report(day(offset), offset * 7) for offset in range(1, 20)),
    ]
    reports = make_df("daily_reports", rows)
    refresh_until(table, reports, populations, datetime(2020, 4, 6))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(HadoopFolder, "create_text", fail)
        refresh_until(table, reports, populations, datetime(2020, 4, 12))
    assert_table_up_to_date(table, rows[:4], populations)

    for cutoff in (datetime(2020, 5, 1), datetime(2020, 5, 1), datetime(2020, 4, 12)):
        refresh_until(table, reports, populations, cutoff)
    assert_table_up_to_date(table, rows, populations)


def test_later_loads_ingest_reports_with_null_arrival_time_exactly_once(
    table, populations
):
    rows = [make_report(day(0), 1, last_update=None), make_report(day(1), 5)]
    for cutoff_day, new_totals in (
        (10, []),
        (20, [(day(2), 9), (day(0), 1)]),
        (20, [(day(1), 2)]),
        (30, []),
    ):
        rows += [
            make_report(report_date, total, last_update=None)
            for report_date, total in new_totals
        ]
        refresh_until(
            table,
            make_df("daily_reports", rows),
            populations,
            datetime(2020, 4, cutoff_day),
        )
        assert_table_up_to_date(table, rows, populations)


def test_refresh_ingests_report_dated_in_year_one(table, populations):
    loads = [[make_report(day(0), 5)], [make_report(day(0), 1, year="0001", month="1")]]
    for load_id, load in enumerate(loads):
        refresh_rate_trend(
            table, make_df("daily_reports", load), populations, str(load_id)
        )
    assert_table_up_to_date(table, loads[0] + loads[1], populations)


def test_backfill_overwrites_one_month_and_is_idempotent(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), CASE_TREND_FIELDS)
    on_time_reports = [
        make_report(date(2020, month, 15), 10 * month) for month in (6, 7, 8)
    ]
    late_reports = [
        make_report(date(2020, month, 15), month - 5) for month in (6, 7, 8)
    ]
    table.append(compute_case_trend(make_df("daily_reports", on_time_reports)))
    other_months = ["year=2020/month=06", "year=2020/month=08"]
    folders_before = table.folders(other_months)

    for _ in range(2):
        backfill_month(
            table,
            make_df("daily_reports", on_time_reports + late_reports),
            date(2020, 7, 20),
        )
        assert_rows_equal(
            table.read().select("total", "change"), [(60, 0), (72, 11), (80, 10)]
        )
    assert table.folders(other_months) == folders_before


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, odd, tmp_path, monkeypatch
):
    table = DatedTable(spark, str(tmp_path), REVISED_REPORT_FIELDS)
    table.append(filter_dated_reports(odd.reports).withColumn("revised", F.lit(False)))
    rows_before = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(HadoopFolder, "create_text", fail)
        merge_revisions(table, odd.revisions)
    assert_rows_equal(table.read(), rows_before)

    merge_revisions(table, odd.revisions)
    assert_matches_sql(table.read(), load_spec_sql("report_revisions_merge"), odd)


def test_merge_is_idempotent(spark, odd, tmp_path):
    report_revisions_merge(spark, odd.location, str(tmp_path))
    merged_twice = report_revisions_merge(spark, odd.location, str(tmp_path))
    assert_matches_sql(merged_twice, load_spec_sql("report_revisions_merge"), odd)


def test_later_merge_ingests_new_reports_without_rewriting_other_partitions(
    spark, tmp_path
):
    def run_merge(reports):
        inputs = write_tables(
            tmp_path / "in", daily_reports=reports, report_revisions=[revision]
        )
        return report_revisions_merge(spark, inputs.location, path).select(
            "report_date", "confirmed"
        )

    path = str(tmp_path / "table")
    initial_reports = [make_report(day(0), 1), make_report(day(40), 2)]
    revision = make_report(
        day(0),
        7,
        report_date=day(0),
        revision_id=1,
        revised_at=datetime(2020, 6, 1),
        withdrawn=False,
    )
    assert_rows_equal(run_merge(initial_reports), [(day(0), 7), (day(40), 2)])
    may_folders = DatedTable.open(spark, path).folders(["year=2020/month=05"])
    new_reports = [
        make_report(day(1), 3, last_update=None),
        make_report(day(70), 4),
        make_report(day(70), 4),
    ]
    assert_rows_equal(
        run_merge(initial_reports + new_reports),
        [(day(0), 7), (day(1), 3), (day(40), 2), (day(70), 4), (day(70), 4)],
    )
    assert DatedTable.open(spark, path).folders(["year=2020/month=05"]) == may_folders
    assert run_merge([make_report(day(2), 5)]).count() == 6


def test_merge_of_unsorted_input_writes_at_most_two_files_per_partition(
    spark, sample, tmp_path
):
    sample.reports.repartition(16).write.parquet(f"{tmp_path}/daily_reports.parquet")
    sample.revisions.repartition(16).write.parquet(
        f"{tmp_path}/report_revisions.parquet"
    )
    report_revisions_merge(spark, str(tmp_path), f"{tmp_path}/table")
    assert (
        max(map(len, DatedTable.open(spark, f"{tmp_path}/table").file_sizes().values()))
        <= 2
    )

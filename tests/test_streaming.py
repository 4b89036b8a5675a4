"""Test that streaming jobs match batch results regardless of input order or interruptions."""

import shutil
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from casecurve.streaming.job import CheckpointError, StreamJob
from casecurve.streaming.rates import CountyMetrics, ThresholdAlerts
from casecurve.streaming.sums import ArrivalWindows, DailyCounts
from casecurve.streaming.versions import CurrentRevisions, ReportDedup
from tests.support import (
    Outage,
    make_arrow_table,
    assert_rows_equal,
    day,
    fail,
    make_df,
    measured_work,
    make_report,
)

JOBS = {
    "stream_daily_counts": DailyCounts,
    "stream_arrival_windows": ArrivalWindows,
    "stream_report_dedup": ReportDedup,
    "stream_current_revisions": CurrentRevisions,
    "stream_county_metrics": CountyMetrics,
    "stream_threshold_alerts": ThresholdAlerts,
}


def write_landing_file(job: StreamJob, rows: list) -> str:
    """Write the rows to a new Parquet file in the job's landing folder and return the folder path."""
    landing_dir = Path(job.path, "landing")
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(job.input_table, rows), landing_dir / f"{uuid4().hex}.parquet"
    )
    return str(landing_dir)


def land_and_process(job: StreamJob, rows: list) -> None:
    job.start(write_landing_file(job, rows)).awaitTermination()


@pytest.mark.parametrize("replacement", [None, "foreign", "older"])
def test_stream_rejects_missing_mismatched_or_stale_checkpoint(
    spark, tmp_path, replacement
):
    job, other_job = (
        DailyCounts(spark, str(tmp_path / name)) for name in ("job", "foreign")
    )
    land_and_process(other_job, [make_report(day(0), 1)])
    land_and_process(job, [make_report(day(0), 1)])
    shutil.copytree(tmp_path / "job/checkpoint", tmp_path / "older/checkpoint")
    land_and_process(job, [make_report(day(1), 2)])
    (tmp_path / "job/checkpoint").rename(tmp_path / "lost")
    if replacement:
        shutil.copytree(
            tmp_path / replacement / "checkpoint", tmp_path / "job/checkpoint"
        )

    landing_dir = write_landing_file(job, [make_report(day(2), 3)])
    with pytest.raises(CheckpointError, match="new folder"):
        job.start(landing_dir)
    rebuilt_job = DailyCounts(spark, str(tmp_path / "rebuilt"))
    rebuilt_job.start(landing_dir).awaitTermination()
    assert_rows_equal(rebuilt_job.result().select("confirmed"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("kind", "shuffled_per_row"),
    [
        (DailyCounts, 8),
        (ReportDedup, 4),
        (CurrentRevisions, 8),
        (ThresholdAlerts, 25),
        (CountyMetrics, 40),
    ],
)
def test_micro_batch_cost_scales_with_batch_size_not_history(
    spark, tmp_path, kind, shuffled_per_row
):
    def make_reports(days):
        revision_fields = {
            "revision_id": 1,
            "revised_at": datetime(2021, 1, 1),
            "withdrawn": False,
        }
        return [
            make_report(day(n), n, county, report_date=day(n), **revision_fields)
            for n in days
            for county in counties
        ]

    counties = [f"County {number}" for number in range(100)]
    population_rows = [("Virginia", county, 9_000) for county in counties]
    populations = make_df(
        "province_state string, admin2 string, population bigint", population_rows
    )
    job = kind(
        spark,
        str(tmp_path),
        *([populations] if kind in (CountyMetrics, ThresholdAlerts) else []),
    )
    land_and_process(job, make_reports(range(300)))
    folders_before = {folder for table in job.tables() for folder in table.folders()}

    batch = [
        *make_reports([300]),
        {**make_reports([100])[0], "confirmed": 5, "revision_id": 2},
    ]
    with measured_work(tmp_path) as metrics:
        land_and_process(job, batch)
    new_folders = {
        folder for table in job.tables() for folder in table.folders()
    } - folders_before
    assert (
        len(batch)
        <= sum(spark.read.parquet(folder).count() for folder in new_folders)
        <= len(batch) + 8
    )
    assert len(batch) <= metrics["shuffled_rows"] <= shuffled_per_row * len(batch)


def test_running_stream_respects_max_files_per_trigger(spark, tmp_path):
    job = DailyCounts(spark, str(tmp_path))
    write_landing_file(job, [make_report(day(0), 1)])
    query = job.start(
        write_landing_file(job, [make_report(day(0), 2, last_update=None)]),
        interval="1 second",
        max_files=1,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.last_change_id().endswith("01")
    assert_rows_equal(
        job.result().select("confirmed", "deaths", "report_rows"), [(3, None, 2)]
    )


def test_late_reports_update_and_retract_alerts(spark, tmp_path, monkeypatch):
    populations = make_df(
        "province_state string, admin2 string, population bigint",
        [("Virginia", "Fairfax", 1_000)],
    )
    job = ThresholdAlerts(spark, str(tmp_path), populations)

    def read_alerts():
        return job.result().select("alert_level", "report_date", "total")

    land_and_process(job, [make_report(day(0), 1), make_report(day(70), 50)])
    assert_rows_equal(
        read_alerts(),
        [(1_000, day(0), 1), (10_000, day(70), 50), (50_000, day(70), 50)],
    )

    # Simulate a failure after the totals are written but before the alerts are written.
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        patch.setattr(job.table, "exchange", fail)
        land_and_process(job, [make_report(day(35), 10)])
    land_and_process(job, [make_report(day(70), -1)])
    assert_rows_equal(read_alerts(), [(1_000, day(0), 1), (10_000, day(35), 10)])


def test_initial_alerts_are_derived_from_totals_without_rescanning_batch(
    spark, tmp_path
):
    population_rows = [
        ("Virginia", "Fairfax", 1_000),
        ("Virginia", "Empty", 0),
        ("Virginia", "Unknown", None),
    ]
    populations = make_df(
        "province_state string, admin2 string, population bigint", population_rows
    )
    job = ThresholdAlerts(spark, str(tmp_path), populations)
    batch = [
        make_report(day(n), n, county)
        for n in range(200)
        for _, county, _ in population_rows
    ]
    batch += [
        make_report(day(5), 5),
        make_report(day(0), None),
        make_report(day(0), 99, None),
    ]
    with measured_work(tmp_path) as metrics:
        land_and_process(job, batch)
    assert metrics["read_rows"] < 4.2 * len(batch)
    alerts = [
        ("Fairfax", 1_000, day(1), 1),
        ("Fairfax", 10_000, day(5), 10),
        ("Fairfax", 50_000, day(50), 50),
    ]
    assert_rows_equal(job.result().drop("province_state"), alerts)

    land_and_process(
        job,
        [
            make_report(day(5), -1),
            make_report(day(5), -1),
            make_report(day(0), 99, None),
        ],
    )
    assert_rows_equal(
        job.result().drop("province_state"),
        [alerts[0], ("Fairfax", 10_000, day(10), 10), alerts[2]],
    )


def test_micro_batch_scans_stored_alerts_once(spark, tmp_path):
    population_rows = [("Virginia", f"County {number}", 1_000) for number in range(200)]
    populations = make_df(
        "province_state string, admin2 string, population bigint", population_rows
    )
    job = ThresholdAlerts(spark, str(tmp_path), populations)
    land_and_process(
        job, [make_report(day(0), 50, county) for _, county, _ in population_rows]
    )
    alerts = job.result().collect()
    with measured_work(tmp_path) as metrics:
        land_and_process(job, [make_report(day(40), 60, "County 0")])
    assert metrics["read_rows"] < 1.2 * len(alerts) + len(population_rows)
    assert_rows_equal(job.result(), alerts)


def test_withdrawal_supersedes_older_revisions_but_not_newer_ones(spark, tmp_path):
    job = CurrentRevisions(spark, str(tmp_path))
    for revision_id, withdrawn, expected in (
        (2, True, []),
        (1, False, []),
        (3, False, [(3,)]),
    ):
        revision = {
            "revision_id": revision_id,
            "revised_at": datetime(2020, 5, revision_id),
            "withdrawn": withdrawn,
        }
        land_and_process(job, [{"report_date": day(0), **revision}])
        assert_rows_equal(job.result().select("revision_id"), expected)


def test_rows_with_invalid_dates_are_quarantined_with_raw_values(spark, tmp_path):
    job = ReportDedup(spark, str(tmp_path))
    land_and_process(
        job,
        [
            make_report(day(0), 1),
            make_report(day(0), 1, month="4", notes="sent again"),
            make_report(day(0), 2, day="31"),
        ],
    )
    assert job.table.partitions() == ["year=2020/month=04"]
    assert_rows_equal(job.result().select("confirmed"), [(1,)])
    assert_rows_equal(
        job.quarantine.read().select("raw_month", "raw_day", "confirmed"),
        [("04", "31", 2)],
    )

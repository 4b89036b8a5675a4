"""Test that task count grows with the input while task size stays bounded, and that unchanged rows are not shuffled."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casecurve import sizing
from casecurve.columns import COUNTY_KEY
from casecurve.jobs.corrections import (
    REVISED_REPORT_FIELDS,
    load_changed_dates,
    merge_revisions,
)
from casecurve.jobs.refresh import open_rate_trend_table, refresh_rate_trend
from casecurve.jobs.upkeep import ReportArchive
from casecurve.operators import joins, key_filter
from casecurve.operators.ranking import rank_distinct_values
from casecurve.plans.counts import compute_county_totals
from casecurve.plans.curves import align_outbreaks
from casecurve.plans.feed_checks import find_stale_streaks
from casecurve.plans.metrics import compute_rate_trend
from casecurve.query_index import QUERIES
from casecurve.sinks.dated_table import DatedTable
from casecurve.sources.tables import Tables
from casecurve.specs import load_spec_sql
from casecurve.streaming.job import StreamJob
from tests.support import (
    Outage,
    assert_matches_sql,
    assert_rows_equal,
    day,
    fail,
    make_df,
    measured_work,
    get_physical_plan,
    make_report,
    settings,
    write_tables,
)

COUNTIES = range(20)
DAYS = range(0, 360, 3)
TASKS = 6
N_REPORTS = len(COUNTIES) * len(DAYS)


@pytest.fixture(scope="module")
def year(tmp_path_factory):
    """Write a year of synthetic reports with one exact duplicate, one late-arriving duplicate and one revision."""
    reports = [
        make_report(day(n), (n // 30) * (40 + county), f"C{county}")
        for n in DAYS
        for county in COUNTIES
    ]
    latest_update = reports[-1]["last_update"]
    labels = [
        {"stname": "Virginia", "ctyname": f"C{county} County", "admin2": f"C{county}"}
        for county in COUNTIES
    ]
    revision = {
        "revision_id": 1,
        "report_date": day(0),
        "revised_at": latest_update,
        "withdrawn": False,
        "confirmed": 7,
    }
    return write_tables(
        tmp_path_factory.mktemp("year"),
        daily_reports=[
            *reports,
            reports[300],
            reports[500] | {"last_update": latest_update},
        ],
        county_population=[
            label | {"sumlev": 50, "popestimate2019": 9_000} for label in labels
        ],
        county_labels=labels,
        report_revisions=[reports[0] | revision],
        report_files=[],
    )


@pytest.fixture
def enlarge(year, monkeypatch):
    """Yield a function that lowers the byte thresholds so ``year`` needs several tasks and few rows can be broadcast."""

    def lower_byte_thresholds():
        monkeypatch.setattr(
            sizing,
            "TASK_BYTES",
            Path(year.path("daily_reports")).stat().st_size // TASKS + 1,
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)

    with settings({sizing.INITIAL_TASKS_SETTING: "3"}):
        yield lower_byte_thresholds


def assert_series_are_distributed(query_name, tables, lower_thresholds):
    expected = QUERIES[query_name](tables.spark, tables.location).collect()
    lower_thresholds()
    result = QUERIES[query_name](tables.spark, tables.location)
    assert set(
        re.findall(r"(\d+)\), REPARTITION_BY_(\w+)", get_physical_plan(result))
    ) == {(str(TASKS), "NUM")}
    assert expected
    assert_rows_equal(result, expected)


def assert_shuffle_bounded(query_name, tables, folder, per_report):
    with measured_work(folder) as metrics:
        assert_matches_sql(
            QUERIES[query_name](tables.spark, tables.location),
            load_spec_sql(query_name),
            tables,
        )
    assert metrics["shuffled_rows"] < per_report * N_REPORTS


def test_small_task_defaults_do_not_override_session_config(spark):
    session, (configured_key, default_key) = (
        spark.newSession(),
        sizing.SMALL_TASK_SETTINGS,
    )
    session.conf.set(configured_key, "1g")
    sizing.set_small_task_defaults(session)
    assert (session.conf.get(configured_key), session.conf.get(default_key)) == (
        "1g",
        sizing.SMALL_TASK_SETTINGS[default_key],
    )


@pytest.mark.parametrize("max_blocks", [1, key_filter.MAX_BLOCKS])
def test_semi_and_anti_joins_are_exact_when_key_filter_is_saturated(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    for how, keep_matches in (("semi", True), ("anti", False)):
        filtered_df = joins.filter_raw_rows_by_keys(
            spark.range(5_000), spark.range(0, 5_000, 10), ["id"], how
        )
        assert_rows_equal(
            filtered_df, [(n,) for n in range(5_000) if (n % 10 == 0) == keep_matches]
        )


def test_incremental_refresh_does_not_shuffle_history(year, enlarge, tmp_path):
    enlarge()
    assert_shuffle_bounded("metrics_incremental_refresh", year, tmp_path, per_report=1)


def test_reproduction_number_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("reproduction_number", year, enlarge)


def test_wave_segmentation_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("wave_segmentation", year, enlarge)


def test_stale_streak_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("stale_count_streaks", year, enlarge)


def test_compaction_processes_at_most_one_month_per_task(spark, year, tmp_path):
    archive = ReportArchive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        archive.load(year.reports)
    with measured_work(tmp_path) as metrics:
        archive.table.compact()
    assert 0 < metrics["task_rows"] < 2 * N_REPORTS / 10
    assert metrics["shuffled_rows"] == 0
    assert_rows_equal(
        archive.read(), year.reports.union(year.reports).select(*archive.read().columns)
    )


def test_counts_as_of_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("counts_as_of", year, enlarge)


def test_nightly_job_shuffles_full_rows_only_for_conflicting_reports(
    spark, year, enlarge, tmp_path
):
    enlarge()
    with measured_work(tmp_path) as metrics:
        published_df = QUERIES["delivered_reports_publish"](spark, year.location)
    assert metrics["shuffled_rows"] < 2 * N_REPORTS
    totals = {
        (f"C{county}", f"{day(n)} 00:00:00"): (n // 30) * (40 + county)
        for n in DAYS
        for county in COUNTIES
    }
    totals["C0", f"{day(0)} 00:00:00"] = 7
    assert_rows_equal(
        published_df.select("admin2", "date", "numConfirmed"),
        [(*key, total) for key, total in totals.items()],
    )


def test_stream_dedup_shuffles_full_rows_only_for_duplicates(year, enlarge, tmp_path):
    enlarge()
    assert_shuffle_bounded("stream_report_dedup", year, tmp_path, per_report=2)


def test_merge_does_not_shuffle_unrevised_reports(spark, year, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    table = DatedTable(spark, str(tmp_path / "reports"), REVISED_REPORT_FIELDS)
    load_changed_dates(table, year.reports)
    with measured_work(tmp_path) as metrics:
        merge_revisions(table, year.revisions)
    assert metrics["shuffled_rows"] < N_REPORTS / 24
    assert_matches_sql(table.read(), load_spec_sql("report_revisions_merge"), year)


def test_stream_daily_counts_reaggregates_only_matching_keys(year, enlarge, tmp_path):
    enlarge()
    assert_shuffle_bounded("stream_daily_counts", year, tmp_path, per_report=2.5)


def test_aligned_curve_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("outbreak_aligned_curves", year, enlarge)


def test_alerts_shuffle_stored_totals_once(year, enlarge, tmp_path):
    enlarge()
    assert_shuffle_bounded("stream_threshold_alerts", year, tmp_path, per_report=4.5)


def test_fatality_ratio_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("lagged_fatality_ratio", year, enlarge)


def test_refresh_handles_late_reports_across_long_gaps_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    days_by_county = {
        "Daily": range(200, 300),
        "Weekly": range(0, 300, 7),
        "Silent": [*range(20), 299],
    }
    reports = [
        make_report(day(n), n * n, county)
        for county in days_by_county
        for n in days_by_county[county]
    ]
    late_reports = [make_report(day(280), 5, county) for county in days_by_county]
    populations = spark.createDataFrame(
        [("Virginia", county, 900) for county in days_by_county],
        [*COUNTY_KEY, "population"],
    )
    table = open_rate_trend_table(spark, str(tmp_path / "trend"))
    for load_id, load in (("1", reports), ("2", late_reports)):
        refresh_rate_trend(
            table,
            write_tables(tmp_path / load_id, daily_reports=load).reports,
            populations,
            load_id,
        )
    full_inputs = write_tables(tmp_path / "whole", daily_reports=reports + late_reports)
    assert_rows_equal(
        table.read(),
        compute_rate_trend(compute_county_totals(full_inputs.reports), populations),
    )


def test_site_completed_totals_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("site_completed_totals", year, enlarge)


def test_validation_does_not_buffer_rows_in_memory(spark, year, tmp_path):
    with measured_work(tmp_path) as metrics:
        QUERIES["report_validation"](spark, year.location)
    assert (metrics["task_rows"], metrics["task_memory"]) == (N_REPORTS + 2, 0)


def test_state_metrics_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("state_daily_metrics", year, enlarge)


def test_calendar_average_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("calendar_moving_average", year, enlarge)


def test_replay_splits_reports_without_sorting(spark, year, tmp_path, monkeypatch):
    monkeypatch.setattr(StreamJob, "start", fail)
    with measured_work(tmp_path) as metrics, pytest.raises(Outage):
        QUERIES["stream_arrival_windows"](spark, year.location)
    assert (metrics["task_rows"], metrics["task_memory"]) == (N_REPORTS + 2, 0)


def test_weekly_incidence_partitions_scale_with_bytes(year, enlarge):
    assert_series_are_distributed("weekly_incidence", year, enlarge)


@pytest.fixture
def condense(monkeypatch):
    """Return a function that lowers the row threshold so ``year`` needs several tasks although its bytes fit in one."""
    return lambda: monkeypatch.setattr(sizing, "TASK_ROWS", N_REPORTS // TASKS + 1)


def test_small_file_with_millions_of_rows_is_repartitioned_by_row_count(
    spark, tmp_path
):
    path = str(tmp_path / "quiet days")
    spark.range(3_000_000, numPartitions=1).selectExpr(
        "id div 400 AS county"
    ).write.parquet(path)
    df = spark.read.parquet(path)
    assert sizing.estimate_task_count(df) == 1
    assert ", 6), REPARTITION_BY_NUM" in get_physical_plan(
        sizing.repartition_by_size(df, ["county"])
    )


def test_non_parquet_files_are_sized_by_bytes(spark, tmp_path):
    spark.range(10).write.orc(str(tmp_path / "rows"))
    assert_rows_equal(
        sizing.repartition_by_size(spark.read.orc(str(tmp_path / "rows")), ["id"]),
        spark.range(10),
    )


def test_wave_segmentation_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("wave_segmentation", year, condense)


def test_wave_segmentation_detects_stale_days_without_extra_site_sort(spark, year):
    plan = get_physical_plan(QUERIES["wave_segmentation"](spark, year.location))
    assert re.findall(r"Sort \[.*site#.*, report_date#\d+ (\w+)", plan) == ["ASC"]


def test_stale_streak_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("stale_count_streaks", year, condense)


@pytest.mark.parametrize("min_days", range(5))
def test_stale_streaks_include_leading_days_excluded_from_aggregation(
    tmp_path, min_days
):
    totals = [0, 0, 0, 4, 5, 5, 5, None, 5, 5, 9, 9, 9]
    tables = write_tables(
        tmp_path,
        daily_reports=[
            make_report(day(2 * n), total) for n, total in enumerate(totals)
        ],
    )
    streaks = [
        (6, 6, 1, 4, 1),
        (8, 12, 3, 5, None),
        (16, 18, 2, 5, 4),
        (20, 24, 3, 9, None),
    ]
    assert_rows_equal(
        find_stale_streaks(compute_county_totals(tables.reports), min_days).drop(
            *COUNTY_KEY
        ),
        [
            (day(start), day(end), days, *rest)
            for start, end, days, *rest in streaks
            if days >= min_days
        ],
    )


def test_aligned_curve_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("outbreak_aligned_curves", year, condense)


def test_fatality_ratio_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("lagged_fatality_ratio", year, condense)


def test_state_metrics_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("state_daily_metrics", year, condense)


def test_state_metrics_shuffles_fewer_rows_than_input_with_many_states(spark, tmp_path):
    reports = [
        make_report(day(n), n * state, province_state=f"S{state}")
        for n in range(96)
        for state in range(20)
    ]
    tables = write_tables(
        tmp_path / "tables",
        daily_reports=reports,
        county_population=[],
        county_labels=[],
    )
    with measured_work(tmp_path) as metrics:
        result = QUERIES["state_daily_metrics"](spark, tables.location)
        assert_matches_sql(result, load_spec_sql("state_daily_metrics"), tables)
    assert metrics["shuffled_rows"] < len(reports)


def test_calendar_average_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("calendar_moving_average", year, condense)


def test_weekly_incidence_partitions_scale_with_row_count(year, condense):
    assert_series_are_distributed("weekly_incidence", year, condense)


def test_align_outbreaks_shuffles_once_by_county_and_once_for_medians(tmp_path):
    totals = [
        ("Virginia", f"C{county}", day(n), 100 + county + n)
        for county in range(200)
        for n in range(5)
    ]
    curves = align_outbreaks(
        make_df(
            "province_state string, admin2 string, report_date date, total bigint",
            totals,
        )
    )
    with measured_work(tmp_path) as metrics:
        assert_rows_equal(
            curves,
            [("Virginia", n, 200, 100 + n, 199.5 + n, 299 + n) for n in range(5)],
        )
    assert metrics["shuffled_rows"] // len(totals) == 2


@pytest.mark.parametrize("many_groups", [False, True])
def test_ranks_are_exact_across_ties_and_bucket_boundaries(many_groups):
    values = {
        "a": [-40_000, -1, -1, 0, 5, 5, 5, 16_383, 16_384, 16_384, 16_385, 2**62],
        "b": [5],
        "c": [7, 7],
    }
    df = make_df(
        "name string, total bigint",
        [(name, n) for name in values for n in [None, *reversed(values[name])]],
    )
    assert_rows_equal(
        rank_distinct_values(df, ["name"], "total", many_groups=many_groups),
        [
            (
                name,
                n,
                sum(other < n for other in totals),
                totals.count(n),
                sum(other > n for other in totals),
            )
            for name, totals in values.items()
            for n in set(totals)
        ],
    )


@pytest.fixture
def roomy(spark, monkeypatch):
    """Return a separate session that allows large tasks, with a row limit that gives ``year`` 12 aggregation tasks."""
    monkeypatch.setattr(sizing, "SUMMED_ROWS", N_REPORTS // 12 + 1)
    session = spark.newSession()
    for key in sizing.SMALL_TASK_SETTINGS:
        session.conf.set(key, "1g")
    return session


def split_reports(tables, folder, suffix=".parquet", num_files=24):
    reports = pq.read_table(tables.path("daily_reports"))
    table_dir = folder / "daily_reports.parquet"
    table_dir.mkdir()
    for part in range(num_files):
        pq.write_table(reports[part::num_files], table_dir / f"{part:06d}_0{suffix}")
    return table_dir


def test_fatality_ratio_scan_partitions_have_bounded_row_count(year, roomy, tmp_path):
    split_reports(year, tmp_path)
    assert_matches_sql(
        QUERIES["lagged_fatality_ratio"](roomy, str(tmp_path)),
        load_spec_sql("lagged_fatality_ratio"),
        year,
    )
    partition_counts = (
        Tables(roomy, str(tmp_path))
        .reports.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert (
        max(row["count"] for row in partition_counts.collect()) < 2 * sizing.SUMMED_ROWS
    )


def test_row_count_estimate_defers_corrupt_file_handling_to_scan(year, roomy, tmp_path):
    table_dir = split_reports(year, tmp_path)
    # Simulate corrupt input with an empty file and a truncated file.
    (table_dir / "empty.parquet").touch()
    (table_dir / "cut.parquet").write_bytes(
        (table_dir / "000000_0.parquet").read_bytes()[:100]
    )
    roomy.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    assert Tables(roomy, str(tmp_path)).reports.count() == N_REPORTS + 2


@pytest.mark.parametrize("suffix", [".parquet", ""])
def test_both_calendar_average_shuffles_are_sized_by_row_count(
    year, roomy, condense, tmp_path, suffix
):
    split_reports(year, tmp_path, suffix)
    condense()
    result = QUERIES["calendar_moving_average"](roomy, str(tmp_path))
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(result)
    ) == [str(TASKS), "12"]
    assert_matches_sql(result, load_spec_sql("calendar_moving_average"), year)


def test_weekly_incidence_avoids_aggregate_after_repartition_and_sort_after_join(
    spark, year, condense
):
    condense()
    result = QUERIES["weekly_incidence"](spark, year.location)
    after_join, before_join = get_physical_plan(result).split("ShuffledHashJoin", 1)
    assert "Sort" not in after_join
    assert "Aggregate" not in before_join.partition("REPARTITION_BY_NUM")[0]
    assert_matches_sql(result, load_spec_sql("weekly_incidence"), year)

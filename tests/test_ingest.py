"""Tests for CSV ingestion against a character-by-character reference parser in Python."""

import re
from collections import Counter
from datetime import datetime

import pytest

from casecurve.columns import COUNT_COLUMNS, SOURCE_KEY
from casecurve.jobs.ingest import (
    DeliveryStore,
    delivery_quality,
    metrics_with_deliveries,
    report_files_ingest,
)
from casecurve.specs import load_spec_sql
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    Outage,
    assert_matches_sql,
    assert_rows_equal,
    fail,
    make_df,
    make_report,
    run_sql,
    write_tables,
)


def split_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return ``None`` if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def parse_line(line: str, column_names: list[str]) -> tuple | None:
    fields = split_fields(line)
    if fields is None or len(fields) != len(column_names):
        return None
    values = {name: fields[column_names.index(name)] or None for name in column_names}
    counts = [values.get(name) for name in COUNT_COLUMNS]
    if not all(
        count is None or re.fullmatch("-?[0-9]{1,18}", count) for count in counts
    ):
        return None
    return *map(values.get, SOURCE_KEY), *(count and int(count) for count in counts)


def parse_file(name: str, text: str | None) -> list[tuple | None] | None:
    """Return a dated row per valid line and ``None`` per invalid line, or ``None`` if the whole file is unusable."""
    if not text or not re.search(r"\d\d-\d\d-\d{4}\.csv\Z", name):
        return None
    try:
        report_date = datetime.strptime(name[-14:], "%m-%d-%Y.csv").date()
    except ValueError:
        return None
    header, *lines = (
        text.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").split("\n")
    )
    column_names = [field.lower().replace("/", "_") for field in split_fields(header)]
    rows = [parse_line(line, column_names) for line in lines if line]
    return [row and (report_date, *row) for row in rows]


def fetch_report_files(tables):
    return run_sql(
        "SELECT file_id, file_name, csv_text FROM report_files ORDER BY received_at, 1",
        tables,
    ).fetchall()


def get_latest_valid_lines(tables):
    latest_by_name = {
        name: (file_id, parse_file(name, text))
        for file_id, name, text in fetch_report_files(tables)
    }
    return [
        (file_id, *row)
        for file_id, rows in latest_by_name.values()
        for row in rows or []
        if row
    ]


def make_report_file(file_id, *lines, name="feed/04-12-2021.csv"):
    """Build a synthetic ``report_files`` row. A higher ``file_id`` gives a later arrival time."""
    return (
        file_id,
        name,
        datetime(2021, 5, file_id),
        "\n".join(["admin2,confirmed", *lines]),
    )


@pytest.mark.parametrize("inputs", ["odd", "larger_sample"])
def test_ingest_stores_valid_lines_from_latest_deliveries(spark, request, inputs):
    tables = request.getfixturevalue(inputs)
    expected = get_latest_valid_lines(tables)
    assert expected
    assert_rows_equal(report_files_ingest(spark, tables.location), expected)


def test_metrics_treat_ingested_lines_as_daily_reports(spark, odd, tmp_path):
    rows_by_table = build_edge_case_tables()
    columns = (*SOURCE_KEY, *COUNT_COLUMNS)
    for _, report_date, *values in get_latest_valid_lines(odd):
        rows_by_table["daily_reports"].append(
            make_report(report_date, **dict(zip(columns, values, strict=True)))
        )
    metrics = metrics_with_deliveries(spark, odd.location)
    assert_matches_sql(
        metrics,
        load_spec_sql("metrics_incremental_refresh"),
        write_tables(tmp_path, **rows_by_table),
    )


@pytest.mark.parametrize("inputs", ["odd", "larger_sample"])
def test_delivery_quality_counts_every_delivery_and_line(spark, request, inputs):
    tables = request.getfixturevalue(inputs)
    counts_by_feed = {}
    for _, name, text in fetch_report_files(tables):
        rows = parse_file(name, text)
        outcomes = (
            ["unusable"] if rows is None else ["good" if row else "bad" for row in rows]
        )
        counts_by_feed.setdefault(name.rpartition("/")[0], Counter()).update(
            ["delivered", *outcomes]
        )
    expected = [
        (feed, counts["delivered"], counts["unusable"], counts["good"], counts["bad"])
        for feed, counts in counts_by_feed.items()
    ]
    assert_rows_equal(delivery_quality(spark, tables.location), expected)


def test_quarantine_records_reason_file_and_line(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    files = [
        make_report_file(1, "A,1", "", 'A",1', "A", "A,n/a"),
        make_report_file(2, "A,1", name="latest.csv"),
        (3, "04-13-2021.csv", datetime(2021, 5, 1), ""),
        (4, "04-14-2021.csv", datetime(2021, 5, 1), '"admin2\nA'),
    ]
    store.load(make_df("report_files", files))
    assert store.reports.partitions() == ["year=2021/month=04/day=12"]
    assert_rows_equal(
        store.quarantine.read().select("file_id", "line_number", "line", "reason"),
        [
            (1, 4, 'A",1', "bad_quoting"),
            (1, 5, "A", "wrong_field_count"),
            (1, 6, "A,n/a", "bad_count"),
            (2, None, None, "no_date_in_name"),
            (3, None, None, "empty_file"),
            (4, 2, "A", "bad_header"),
        ],
    )


def test_keeps_only_latest_delivery_across_loads_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    store = DeliveryStore(spark, str(tmp_path))
    initial_files = [
        make_report_file(2, "old,1"),
        make_report_file(4, "other,1", name="04-12-2021.csv"),
    ]
    latest_files = [make_report_file(3, "new,2", "bad")]
    store.load(make_df("report_files", initial_files))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(store.ledger, "append", fail)
        store.load(make_df("report_files", latest_files))
    for files in (
        latest_files,
        [make_report_file(1, "older,0"), *initial_files, *latest_files],
    ):
        store.load(make_df("report_files", files))
    assert_rows_equal(
        store.reports.read().select("file_id", "admin2"), [(3, "new"), (4, "other")]
    )
    assert_rows_equal(store.quarantine.read().select("file_id", "line"), [(3, "bad")])

"""Tests for each CLI subcommand, invoked as a scheduler would invoke it."""

import re
import shlex
from pathlib import Path

import pytest

from casecurve.cli import build_parser, main
from casecurve.query_index import QUERIES
from casecurve.sinks.dated_table import read_dated_table
from tests.support import assert_rows_equal, day, make_report, write_tables


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with small input tables under ``in``."""
    write_tables(
        tmp_path / "in",
        daily_reports=[
            make_report(day(0), 1),
            make_report(day(1), 3),
            make_report(day(1), 5, day="31"),
        ],
        county_population=[("Fairfax County", "Virginia", 50, None, 1_000)],
        county_labels=[("Fairfax County", "Virginia", "Fairfax")],
        area_rules=[("north", "Virginia", "fair")],
        report_revisions=[],
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_readme_commands_parse():
    readme = (
        (Path(__file__).parents[1] / "README.md")
        .read_text(encoding="utf-8")
        .replace("\\\n", "")
    )
    commands = re.findall(
        r"^(?:python -m casecurve|spark-submit .* casecurve/__main__.py) (.*)",
        readme,
        re.MULTILINE,
    )
    parsed = [
        build_parser().parse_args(shlex.split(command, comments=True))
        for command in commands
    ]
    assert len(parsed) >= 4
    assert any(args.hive and args.registry for args in parsed)


def test_list_describes_every_query(run, capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_writes_result(spark, run, tmp_path):
    run("query name_contains_total --input ~/in --output ~/out")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(1, 1_000)])


def test_sql_queries_input_tables(spark, run, tmp_path):
    run(
        "sql 'SELECT sum(confirmed) AS cases FROM {daily_reports}' --input ~/in --output ~/out"
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [(9,)])


def test_publish_single_area_to_folder(run, capsys):
    run("publish --area north --input ~/in --folder ~/tables --clock 2020-04-05T09:07")
    assert capsys.readouterr().out == "north_moving_average_20200405_0907\n"


def test_refresh_export_and_unused_folders(spark, run, tmp_path, capsys):
    for until in ("2020-04-03", "2020-04-04"):
        run(f"refresh --input ~/in --table ~/metrics --until {until}")
    run("export --table ~/metrics --output ~/out")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("total", "change"),
        [(1, 0), (3, 2_000)],
    )
    for command, n_unused in (("unused", 0), ("compact", 2), ("unused", 2)):
        run(f"{command} --table ~/metrics")
        assert len(capsys.readouterr().out.splitlines()) == n_unused
    run("export --table ~/metrics --output ~/later --first 2020-04-02")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "later")).select("total", "change"),
        [(3, 2_000)],
    )


@pytest.mark.parametrize("command", ["backfill 2020-04", "merge-revisions"])
def test_backfill_and_merge_revisions_write_dated_table(spark, run, tmp_path, command):
    run(f"{command} --input ~/in --table ~/table")
    assert_rows_equal(
        read_dated_table(spark, str(tmp_path / "table")).select("report_date"),
        [(day(0),), (day(1),)],
    )


def test_validate_prints_quarantine_reasons(run, capsys):
    run("validate --input ~/in --output ~/out")
    assert "bad_date" in capsys.readouterr().out


def test_ingest_loads_csv_directory_idempotently(spark, run, tmp_path):
    (tmp_path / "in" / "04-12-2021.csv").write_text(
        "Admin2,Confirmed\nDoña Ana,7\n", encoding="utf-8-sig"
    )
    for _ in range(2):
        run("ingest --loose-files --input ~/in --store ~/store")
    stored_df = read_dated_table(spark, str(tmp_path / "store" / "reports"))
    assert_rows_equal(stored_df.select("admin2", "confirmed"), [("Doña Ana", 7)])


def test_merged_reports_can_be_published(spark, run, tmp_path):
    run("merge-revisions --input ~/in --table ~/merged")
    run("publish counts --input ~/in --reports ~/merged --folder ~/published")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/published/tables/*/*").select("confirmed"),
        [(1,), (3,)],
    )


def test_nightly_repair_names_and_retire_write_outputs(run, tmp_path, capsys):
    write_tables(tmp_path / "in", report_files=[], job_runs=[])
    run(
        "nightly --input ~/in --store ~/store --folder ~/published --clock 2020-04-05T09:07"
    )
    assert capsys.readouterr().out == "county_moving_average_20200405_0907\n"
    run("repair-names --input ~/in --output ~/repaired")
    run("retire --input ~/in --output ~/retention")
    assert (tmp_path / "repaired/daily_reports.parquet").exists() and (
        tmp_path / "retention/to_drop"
    ).exists()


def test_stream_processes_landing_folder(spark, run, tmp_path):
    write_tables(tmp_path / "landing", daily_reports=[make_report(day(0), 2)])
    with pytest.raises(SystemExit, match="--input is required"):
        run("stream county-metrics --landing ~/landing --state ~/state")
    run("stream county-metrics --input ~/in --landing ~/landing --state ~/state")
    assert_rows_equal(
        read_dated_table(spark, str(tmp_path / "state" / "metrics")).select("rate"),
        [(2_000,)],
    )

"""Tests that table writes are atomic and modify only the affected partitions."""

import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from casecurve.folders import HadoopFolder
from casecurve.functions.dates import Period
from casecurve.operators import joins
from casecurve.scratch import materialize
from casecurve.sinks import dated_table
from casecurve.sinks.dated_table import DatedTable, read_dated_table
from tests.support import Outage, assert_rows_equal, day, fail, make_df, measured_work

FIELDS = "report_date date, name string, n bigint"
KEY = ["report_date", "name"]
APRIL = "year=2020/month=04"
MAY = "year=2020/month=05"
STORED_ROWS = [(day(0), "a", 1), (day(0), None, 2), (day(30), "a", 3)]


@pytest.fixture
def table(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), FIELDS)
    table.append(make_df(FIELDS, STORED_ROWS), "load-1")
    return table


@pytest.fixture
def keyed(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), FIELDS, key=KEY)
    table.upsert(make_df(FIELDS, STORED_ROWS))
    return table


def test_new_table_is_empty(spark, tmp_path):
    df = DatedTable(spark, str(tmp_path / "new"), FIELDS).read()
    assert df.dtypes == make_df(FIELDS, []).dtypes
    assert df.isEmpty()
    with pytest.raises(FileNotFoundError):
        read_dated_table(spark, str(tmp_path / "new"))


def test_upsert_writes_only_updates_and_preserves_earlier_snapshot(
    spark, keyed, tmp_path
):
    snapshot_df = keyed.read()
    initial_folders = keyed.folders()
    updates = [(day(0), None, 20), (day(1), "b", 4)]
    keyed.upsert(make_df(FIELDS, updates))
    assert_rows_equal(
        read_dated_table(spark, str(tmp_path)),
        [STORED_ROWS[0], STORED_ROWS[2], *updates],
    )
    assert set(initial_folders) < set(keyed.folders())
    assert spark.read.parquet(
        *set(keyed.folders()) - set(initial_folders)
    ).count() == len(updates)
    assert_rows_equal(snapshot_df, STORED_ROWS)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_read_does_not_shuffle_largest_write_in_partition(
    keyed, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    unchanged_rows = [(day(1), str(n), n) for n in range(2_000)]
    keyed.upsert(
        make_df(
            FIELDS,
            [
                *unchanged_rows,
                (day(0), None, None),
                (day(0), "a", 10),
                (day(2), None, 20),
            ],
        )
    )
    latest_rows = [(day(0), "a", 0), (day(2), None, None)]
    keyed.upsert(make_df(FIELDS, latest_rows))
    with measured_work(tmp_path) as task_metrics:
        assert_rows_equal(
            keyed.read(),
            [*unchanged_rows, (day(0), None, None), *latest_rows, STORED_ROWS[2]],
        )
    assert task_metrics["shuffled_rows"] < len(unchanged_rows) / 10
    assert task_metrics["read_rows"] < 2.1 * len(unchanged_rows)


@pytest.mark.parametrize(
    ("broadcast_bytes", "scans"), [(0, 3), (joins.BROADCAST_BYTES, 2)]
)
def test_read_matching_finds_partitions_and_sizes_in_one_scan(
    keyed, tmp_path, monkeypatch, broadcast_bytes, scans
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    null_date_row = (None, "a", 4)
    keyed.upsert(make_df(FIELDS, [null_date_row]))
    rows = [
        *((day(n % 3), str(n), n) for n in range(2_000)),
        STORED_ROWS[1],
        STORED_ROWS[1],
        null_date_row,
    ]
    keys_df = materialize(make_df(FIELDS, rows))
    with measured_work(tmp_path) as task_metrics:
        assert_rows_equal(
            keyed.read_matching(keys_df, KEY), [STORED_ROWS[1], null_date_row]
        )
    assert task_metrics["read_rows"] < (scans + 0.1) * len(rows)
    assert keyed.read_matching(make_df(FIELDS, []), KEY).isEmpty()


def test_partition_is_compacted_after_max_upserts(keyed, monkeypatch):
    monkeypatch.setattr(dated_table, "MAX_UPSERTS", 3)
    for n, n_folders in ((9, 2), (None, 3), (7, 1), (6, 2)):
        keyed.upsert(make_df(FIELDS, [(day(0), "a", n)]))
        assert len(keyed.folders([APRIL])) == n_folders
        assert_rows_equal(keyed.read(), [(day(0), "a", n), *STORED_ROWS[1:]])


def test_read_prunes_partitions_outside_period(spark, table, tmp_path):
    table.append(
        make_df(FIELDS, [(day(31), "b", 4), (day(70), "c", 5), (None, "undated", 6)])
    )
    df = read_dated_table(spark, str(tmp_path), Period(day(31), day(40)))
    assert_rows_equal(df, [(day(31), "b", 4)])
    assert all(MAY in file for file in df.inputFiles())


def test_release_deletes_only_replaced_folders_from_current_run(spark, table, tmp_path):
    reopened_table = DatedTable.open(spark, str(tmp_path))
    previous_run_folders = table.folders([APRIL])
    reopened_table.append(make_df(FIELDS, STORED_ROWS[:1]))
    reopened_table.compact()
    reopened_table.release()
    assert reopened_table.unused_folders() == previous_run_folders
    assert_rows_equal(reopened_table.read(), [*STORED_ROWS, STORED_ROWS[0]])


def test_partition_is_dropped_when_all_rows_are_deleted(table):
    table.exchange(make_df(FIELDS, STORED_ROWS[2:]), KEY, make_df(FIELDS, []))
    assert table.partitions() == [APRIL]


def test_append_is_idempotent_by_change_id_across_instances(spark, table, tmp_path):
    df = make_df(FIELDS, [(day(1), "b", 4)])
    table.append(df, "load-2")
    for change_id in ("load-1", "load-2"):
        DatedTable(spark, str(tmp_path), FIELDS).append(df, change_id)
    assert_rows_equal(
        read_dated_table(spark, str(tmp_path)), [*STORED_ROWS, (day(1), "b", 4)]
    )


def test_failed_commit_is_invisible_and_files_are_listed_as_unused(
    spark, table, tmp_path, monkeypatch
):
    df = make_df(FIELDS, [(day(0), "a", 10)])
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(HadoopFolder, "create_text", fail)
        table.replace([APRIL], df, "load-2")
    assert_rows_equal(table.read(), STORED_ROWS)

    table.replace([APRIL], df, "load-2")
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2
    for folder in unused_folders:
        assert Path(folder).is_relative_to(tmp_path)
        shutil.rmtree(folder)
    assert_rows_equal(table.read(), [(day(0), "a", 10), STORED_ROWS[2]])


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = (
        spark.range(50, numPartitions=2)
        .select(F.lit(day(40)), F.lit("b"), "id")
        .toDF(*table.schema.names)
    )
    table.append(df.mapInArrow(fail_first_attempt, FIELDS))
    assert_rows_equal(
        table.read(), [*STORED_ROWS, *((day(40), "b", n) for n in range(50))]
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "première"

"""Helpers for building small inputs and for comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from casecurve.sources.schemas import SCHEMAS
from casecurve.sources.tables import Tables

Rows = Iterable[Sequence | Mapping]


class Outage(Exception):
    """Simulated failure that interrupts a job mid-run."""


def fail(*_: object, **__: object) -> None:
    """Raise ``Outage``. Patch this over any job step to inject a failure."""
    raise Outage


def day(number: int) -> date:
    """Return the date ``number`` days after 1 April 2020."""
    return date(2020, 4, 1) + timedelta(number)


def make_report(
    reported_on: date,
    confirmed: int | None,
    admin2: str | None = "Fairfax",
    **other: object,
) -> dict:
    """Build an on-time report row for Virginia; ``other`` adds or overrides columns."""
    return {
        "country_region": "US",
        "province_state": "Virginia",
        "admin2": admin2,
        "last_update": datetime.combine(reported_on + timedelta(1), time(5)),
        "confirmed": confirmed,
        "year": f"{reported_on:%Y}",
        "month": f"{reported_on:%m}",
        "day": f"{reported_on:%d}",
        **other,
    }


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from the same arguments as ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Rows) -> Tables:
    """Write input tables to ``folder`` as Parquet files."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return Tables(SparkSession.active(), str(folder))


def run_sql(query: str, tables: Tables) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB with the input tables registered as views."""
    connection = duckdb.connect()
    for path in Path(tables.location).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(query)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows where {len(expected_rows)} were expected"


def assert_matches_sql(actual: DataFrame, query: str, tables: Tables) -> None:
    """Assert that the schema and rows match DuckDB's result for ``query``, which must be non-empty."""
    expected = run_sql(query, tables)
    schema = from_arrow_schema(
        pa.table(expected.limit(0)).schema, prefer_timestamp_ntz=True
    )
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes} where {expected_dtypes} were expected"
    expected_rows = expected.fetchall()
    assert expected_rows, "the statement gives no rows to compare with"
    assert_rows_equal(actual, expected_rows)


@contextmanager
def measured_work(folder: Path) -> Iterator[Counter]:
    """Collect task metrics for the Spark jobs in a ``with`` block, using an event log written to ``folder``.

    ``read_rows`` and ``shuffled_rows`` are totals across tasks. ``task_rows`` is the maximum number of rows
    written by a single task, and ``task_memory`` is the highest peak execution memory of any task, in bytes.
    """
    spark, stats = SparkSession.active(), Counter()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield stats
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            stats["read_rows"] += metrics["Input Metrics"]["Records Read"]
            stats["shuffled_rows"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            stats["task_rows"] = max(
                stats["task_rows"], metrics["Output Metrics"]["Records Written"]
            )
            stats["task_memory"] = max(
                stats["task_memory"], metrics["Peak Execution Memory"]
            )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    conf = SparkSession.active().conf
    original_values = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected

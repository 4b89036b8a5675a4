"""Test the SQL statements and error handling for MySQL and PostgreSQL using a mock JDBC connection."""

import re
from contextlib import closing
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from casecurve.sinks.database import Database
from tests.support import make_df

ROWS = [
    ("2020-04-01 00:00:00", "x" * 160, None, 1),
    ("2020-04-02 00:00:00", None, "y" * 7_000, 2),
]
FIELDS = "date string, county string, notes string, n bigint"

# Per vendor: identifier quote, rename statement, and SQLSTATE codes for table exists, table not found, duplicate key.
VENDORS = {
    "mysql": (
        "`",
        "RENAME TABLE cases.staging TO cases.figures",
        "42S01",
        "42S02",
        "23000",
    ),
    "postgresql": (
        '"',
        "ALTER TABLE cases.staging RENAME TO figures",
        "42P07",
        "42P01",
        "23505",
    ),
}


class RecordingConnection:
    """Mock JDBC connection that records statements. ``errors`` maps statement prefixes to SQLSTATE codes to raise."""

    def __init__(self):
        self.statements = []
        self.errors = {}
        self.declared = []

    def send(self, statement):
        self.statements.append(re.sub("staging_[0-9a-f]{32}", "staging", statement))
        for prefix, sql_state in self.errors.items():
            if statement.startswith(prefix):
                raise Py4JJavaError(
                    sql_state,
                    SimpleNamespace(
                        _target_id="error",
                        getSQLState=lambda sql_state=sql_state: sql_state,
                    ),
                )
        return SimpleNamespace(
            next=bool, getString=lambda _: str(len(ROWS)), close=bool
        )

    def connection(self):
        def prepare_statement(statement):
            return SimpleNamespace(
                setString=lambda *_: None,
                execute=lambda: self.send(statement),
                close=bool,
            )

        mock_statement = SimpleNamespace(executeQuery=self.send)
        return closing(
            SimpleNamespace(
                prepareStatement=prepare_statement,
                createStatement=lambda: mock_statement,
                close=bool,
            )
        )


@pytest.fixture
def recorder(monkeypatch):
    recorder = RecordingConnection()
    monkeypatch.setattr(Database, "_connection", lambda _: recorder.connection())
    monkeypatch.setattr(
        DataFrameWriter,
        "option",
        lambda self, *option: recorder.declared.append(option) or self,
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda _: recorder.send("(rows)"))
    return recorder


def database(spark, vendor):
    # The JDBC URL is a placeholder; no connection is ever opened.
    return Database(spark, f"jdbc:{vendor}://db.invalid/cases", schema="cases")


@pytest.mark.parametrize("vendor", VENDORS)
def test_first_append_sets_column_types_then_validates_indexes_and_renames_staging_table(
    spark, recorder, vendor
):
    quote, rename_sql, *_ = VENDORS[vendor]
    database(spark, vendor).append(make_df(FIELDS, ROWS), "figures")
    create_index_sql = (
        f"CREATE INDEX staging_dates ON cases.staging ({quote}date{quote})"
    )
    assert recorder.statements == [
        "(rows)",
        "SELECT COUNT(*) FROM cases.staging",
        create_index_sql,
        rename_sql,
    ]
    assert (
        "createTableColumnTypes",
        "`date` VARCHAR(255), `county` VARCHAR(320)",
    ) in recorder.declared


@pytest.mark.parametrize("vendor", VENDORS)
def test_append_to_existing_table_uses_single_insert_select(spark, recorder, vendor):
    quote, rename_sql, table_exists_code, *_ = VENDORS[vendor]
    recorder.errors[rename_sql[:11]] = table_exists_code
    database(spark, vendor).append(make_df(FIELDS, ROWS).select("n"), "figures")
    insert_sql = f"INSERT INTO cases.figures ({quote}n{quote}) SELECT {quote}n{quote} FROM cases.staging"
    assert recorder.statements[-3:] == [
        rename_sql,
        insert_sql,
        "DROP TABLE cases.staging",
    ]


@pytest.mark.parametrize("vendor", VENDORS)
def test_only_expected_sql_errors_are_suppressed(spark, recorder, vendor):
    *_, table_exists_code, table_not_found_code, duplicate_key_code = VENDORS[vendor]
    db = database(spark, vendor)
    recorder.errors = {
        "CREATE": table_exists_code,
        "INSERT": duplicate_key_code,
        "SELECT": table_not_found_code,
    }
    db.insert_once({"dbtable": "O'Neil"}, "runs", key="dbtable")
    assert recorder.statements[-1].endswith("VALUES (?)")
    assert not db.exists("runs")

    recorder.errors = {"SELECT": "08006"}
    with pytest.raises(Py4JJavaError):
        db.exists("runs")

"""JDBC sink for tables in a relational database."""

import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import quote_columns
from casecurve.scratch import staged
from casecurve.sinks.embedded import runs_in_one_process, start_embedded_database

# Session settings under this prefix are JDBC options: spark.casecurve.jdbc.url, .user, .password and so on.
SETTINGS_PREFIX = "spark.casecurve.jdbc."

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_DATE_COLUMNS = ("report_date", "date")
_BATCH_SIZE = 5_000
_MAX_LOAD_ATTEMPTS = 3
_MIN_TEXT_WIDTH, _MAX_TEXT_WIDTH = 255, 4_000
_MYSQL_FAMILY = ("mysql", "mariadb")

# SQLSTATE codes for MySQL, PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "42X05", "42Y55")
_TABLE_EXISTS_SQLSTATES = ("42S01", "42P07", "X0Y32")
_DUPLICATE_KEY_SQLSTATES = ("23000", "23505")


@dataclass(frozen=True)
class Database:
    """Client for the database at a JDBC ``url``, limited to ``connections`` concurrent connections.

    ``options`` are Spark's JDBC options. ``schema`` overrides the connection's default schema.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Create a client from the session's ``spark.casecurve.jdbc.*`` settings."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        url = options.pop("url")
        connections = int(options.pop("numPartitions", cls.connections))
        return cls(spark, url, options, connections=connections)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database | None":
        """Create an empty schema in the configured database for a trial run.

        If no database is configured, start an embedded one for a single-process session, or return None on a cluster.
        """
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None:
            return (
                cls(spark, start_embedded_database(spark))
                if runs_in_one_process(spark)
                else None
            )
        database = replace(cls.configured(spark), schema=f"trial_{uuid4().hex}")
        database._execute(f"CREATE SCHEMA {database.schema}")
        return database

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append ``df`` to ``table``, creating it if needed. Each row is written once, or none are.

        Spark commits each task independently, so the tasks write to a staging table. A single SQL statement
        then renames it, or copies its rows into the target table if that already exists.
        """
        target_table = self._qualified(table)
        with staged(df) as materialized_df:
            staging_table = self._stage(materialized_df)
        with _suppress_sql_states(_TABLE_EXISTS_SQLSTATES):
            self._execute(self._rename_statement(staging_table, table))
            return
        columns = ", ".join(map(self._quoted, df.columns))
        self._execute(
            f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {self._qualified(staging_table)}"
        )
        self._drop(staging_table)

    def insert_once(self, row: Mapping[str, str], table: str, key: str) -> None:
        """Insert a ``row`` of short strings unless its primary ``key`` already exists. Creates ``table`` if needed."""
        qualified_name = self._qualified(table)
        columns = [self._quoted(column) for column in row]
        column_defs = ", ".join(f"{column} VARCHAR(255) NOT NULL" for column in columns)
        with _suppress_sql_states(_TABLE_EXISTS_SQLSTATES):
            self._execute(
                f"CREATE TABLE {qualified_name} ({column_defs}, PRIMARY KEY ({self._quoted(key)}))"
            )
        with _suppress_sql_states(_DUPLICATE_KEY_SQLSTATES):
            placeholders = ", ".join("?" for _ in columns)
            self._execute(
                f"INSERT INTO {qualified_name} ({', '.join(columns)}) VALUES ({placeholders})",
                *row.values(),
            )

    def read(self, table: str) -> DataFrame:
        """Read the full table. If it has a date column, each connection fetches one date range using the index."""
        qualified_name = self._qualified(table)
        supports_pushdown = self._vendor != "derby"
        properties = {
            "fetchsize": str(_BATCH_SIZE),
            "pushDownPredicate": str(supports_pushdown),
            **self.options,
        }
        df = self.spark.read.jdbc(self.url, qualified_name, properties=properties)
        date_column = next(
            (self._quoted(column) for column in _DATE_COLUMNS if column in df.columns),
            None,
        )
        if date_column is None:
            return df
        min_date, max_date = (
            self._value(f"SELECT {agg}({date_column}) FROM {qualified_name}")
            for agg in ("MIN", "MAX")
        )
        boundaries = (
            _compute_date_boundaries(min_date, max_date, self.connections)
            if min_date
            else []
        )
        if not boundaries:
            return df
        predicates = [
            f"{date_column} < '{boundaries[0]}' OR {date_column} IS NULL",
            *(
                f"{date_column} >= '{lower}' AND {date_column} < '{upper}'"
                for lower, upper in pairwise(boundaries)
            ),
            f"{date_column} >= '{boundaries[-1]}'",
        ]
        return self.spark.read.jdbc(
            self.url, qualified_name, predicates=predicates, properties=properties
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        with _suppress_sql_states(_TABLE_NOT_FOUND_SQLSTATES):
            self._execute(f"SELECT 1 FROM {self._qualified(table)} WHERE 1 = 0")
            return True
        return False

    def _stage(self, df: DataFrame) -> str:
        """Load ``df`` into a new staging table, verify the row count and return the table name.

        If an executor is lost after committing but before reporting success, Spark retries its task and duplicates
        those rows. The row count is then too high, and the load is retried from the materialized ``df``.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"staging_{uuid4().hex}"
            with ExitStack() as cleanup:
                cleanup.callback(self._drop, staging_table)
                self._write(df, staging_table)
                if (
                    int(
                        self._value(
                            f"SELECT COUNT(*) FROM {self._qualified(staging_table)}"
                        )
                    )
                    == expected_count
                ):
                    self._index_dates(staging_table, df.columns)
                    cleanup.pop_all()
                    return staging_table
        raise RuntimeError(
            f"The database held other rows than were sent, {_MAX_LOAD_ATTEMPTS} times in a row"
        )

    def _write(self, df: DataFrame, table: str) -> None:
        writer = (
            df.write.format("jdbc")
            .mode("append")
            .options(batchsize=_BATCH_SIZE, numPartitions=self.connections)
        )
        if column_types := self._text_types(df):
            writer = writer.option("createTableColumnTypes", column_types)
        writer.options(
            **self.options, url=self.url, dbtable=self._qualified(table)
        ).save()

    def _text_types(self, df: DataFrame) -> str:
        """Return ``VARCHAR`` DDL for the string columns, sized at twice the longest value to leave room for appends.

        Columns with very long values keep the database's unbounded type. In Derby, so does every string column
        except ``date``, because Spark cannot write null strings to any other type there.
        """
        string_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and (self._vendor != "derby" or name == "date")
        ]
        max_lengths = (
            df.agg(
                *(F.zeroifnull(F.max(F.length(name))) for name in string_cols)
            ).first()
            if string_cols
            else []
        )
        return ", ".join(
            f"{quote_columns(name)} VARCHAR({max(2 * length, _MIN_TEXT_WIDTH)})"
            for name, length in zip(string_cols, max_lengths, strict=True)
            if 2 * length <= _MAX_TEXT_WIDTH
        )

    def _index_dates(self, table: str, columns: Collection[str]) -> None:
        if date_column := next(
            (column for column in _DATE_COLUMNS if column in columns), None
        ):
            self._execute(
                f"CREATE INDEX {table}_dates ON {self._qualified(table)} ({self._quoted(date_column)})"
            )

    def _drop(self, staging_table: str) -> None:
        with _suppress_sql_states(_TABLE_NOT_FOUND_SQLSTATES):
            self._execute(f"DROP TABLE {self._qualified(staging_table)}")

    def _value(self, query: str) -> str | None:
        with self._connection() as connection, closing(
            connection.createStatement().executeQuery(query)
        ) as result:
            result.next()
            return result.getString(1)

    def _execute(self, statement: str, *params: str) -> None:
        with self._connection() as connection, closing(
            connection.prepareStatement(statement)
        ) as prepared:
            for position, param in enumerate(params, 1):
                prepared.setString(position, param)
            prepared.execute()

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        if self._vendor == "derby":
            return f"RENAME TABLE {self._qualified(old_name)} TO {new_name}"
        if self._vendor in _MYSQL_FAMILY:
            return f"RENAME TABLE {self._qualified(old_name)} TO {self._qualified(new_name)}"
        return f"ALTER TABLE {self._qualified(old_name)} RENAME TO {new_name}"

    def _qualified(self, table: str) -> str:
        if not _IDENTIFIER_PATTERN.fullmatch(table):
            raise ValueError(
                f"A table name has only letters, digits and underscores, unlike {table!r}"
            )
        return f"{self.schema}.{table}" if self.schema else table

    def _quoted(self, column: str) -> str:
        quote = "`" if self._vendor in _MYSQL_FAMILY else '"'
        return quote + column.replace(quote, quote * 2) + quote

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @property
    def _vendor(self) -> str:
        return self.url.split(":")[1]


def _compute_date_boundaries(
    min_date: str, max_date: str, num_ranges: int
) -> list[date]:
    """Return the boundaries that split a date span into equal ranges. Both bounds must start with an ISO date."""
    start = date.fromisoformat(min_date[:10])
    end = date.fromisoformat(max_date[:10])
    return sorted(
        {start + (end - start) * step // num_ranges for step in range(1, num_ranges)}
        - {start}
    )


@contextmanager
def _suppress_sql_states(sql_states: Collection[str]) -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() not in sql_states:
            raise

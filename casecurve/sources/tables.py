"""Read input tables by name from a Parquet folder or a catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecurve.functions.dates import Period, date_partition_values
from casecurve.sinks.dated_table import read_dated_table
from casecurve.sizing import tune_session_for_input
from casecurve.sources.schemas import SCHEMAS

CATALOG_SCHEME = "catalog:"


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables at ``location``: a folder of ``<table>.parquet``, or ``catalog:<database>``."""

    spark: SparkSession
    location: str

    @property
    def in_catalog(self) -> bool:
        """Whether the location refers to a catalog database."""
        return self.location.startswith(CATALOG_SCHEME)

    def read(self, name: str) -> DataFrame:
        """Read a table by name.

        Files are read with the declared schema, which keeps partition values such as ``04`` as strings and
        widens counts to ``bigint``. Reading ``daily_reports`` also tunes the session's partition settings.
        """
        if self.in_catalog:
            return _tune_session_for_table(
                name,
                self.spark.table(
                    f"{self.location.removeprefix(CATALOG_SCHEME)}.{name}"
                ),
            )
        return _tune_session_for_table(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema instead of the declared one. Partition values remain strings."""
        if self.in_catalog:
            return self.read(name)
        schema = self.spark.read.parquet(
            self.path(name), recursiveFileLookup=True
        ).schema
        for column in self.spark.read.parquet(self.path(name)).columns:
            if column not in schema.names:
                schema.add(column, "string")
        return _tune_session_for_table(
            name, self.spark.read.schema(schema).parquet(self.path(name))
        )

    def sql(self, statement: str, **named: object) -> DataFrame:
        """Run Spark SQL, resolving placeholders such as ``{daily_reports}`` to input tables.

        DataFrames in ``named`` become additional tables; other values are bound as ``:name`` parameters.
        """
        extra_tables = {
            name: value for name, value in named.items() if isinstance(value, DataFrame)
        }
        parameters = {
            name: value for name, value in named.items() if name not in extra_tables
        }
        input_tables = {
            name: self.read(name) for name in SCHEMAS if f"{{{name}}}" in statement
        }
        return self.spark.sql(statement, parameters, **(input_tables | extra_tables))

    def path(self, name: str) -> str:
        """Return a table's Parquet path. Only applies when the location is a folder."""
        return f"{self.location}/{name}.parquet"

    @property
    def reports(self) -> DataFrame:
        """Daily cumulative counts as reported by each source."""
        return self.read("daily_reports")

    @property
    def census(self) -> DataFrame:
        """Population estimates by census name."""
        return self.read("county_population")

    @property
    def labels(self) -> DataFrame:
        """Mapping from census names to the names used in reports."""
        return self.read("county_labels")

    @property
    def rules(self) -> DataFrame:
        """County name fragments that define each metro area."""
        return self.read("area_rules")

    @property
    def merges(self) -> DataFrame:
        """Mapping from reported county names to the names they are merged into."""
        return self.read("county_merges")

    @property
    def borders(self) -> DataFrame:
        """Pairs of adjacent counties."""
        return self.read("county_borders")

    @property
    def revisions(self) -> DataFrame:
        """Corrections and withdrawals of past reports."""
        return self.read("report_revisions")

    @property
    def deliveries(self) -> DataFrame:
        """Delivered CSV files, one per row."""
        return self.read("report_files")

    @property
    def runs(self) -> DataFrame:
        """The scheduler's log of publish attempts."""
        return self.read("job_runs")


@dataclass(frozen=True)
class TablesWithStoredReports(Tables):
    """``Tables`` that reads daily reports from the ingested, merged or landed table at ``stored_reports``.

    If ``period`` is set, only its partitions are scanned. Columns missing from the stored table are read as null.
    """

    stored_reports: str
    period: Period | None = None

    def read(self, name: str) -> DataFrame:
        if name != "daily_reports":
            return super().read(name)
        reports_df = _tune_session_for_table(
            name, read_dated_table(self.spark, self.stored_reports, self.period)
        )
        return reports_df.withColumns(date_partition_values(F.col("report_date"))).to(
            StructType.fromDDL(SCHEMAS[name])
        )


def _tune_session_for_table(name: str, df: DataFrame) -> DataFrame:
    if name == "daily_reports":
        tune_session_for_input(df)
    return df

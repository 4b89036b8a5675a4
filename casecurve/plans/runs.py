"""Derive the status of published tables from the scheduler's run history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.functions.names import METRICS_SUFFIX, run_stamp
from casecurve.operators.joins import Lookup, join_hot_keys
from casecurve.operators.ranking import max_row_per_key
from casecurve.sources.tables import Tables

RETENTION_DAYS = 30


def build_registry_entries(runs: DataFrame) -> DataFrame:
    """Return one row per table with a successful run. ``saved_runs`` above 1 means the table has duplicate rows."""
    return (
        runs.withColumns(_run_stamp_columns())
        .groupBy("dbtable", "area", "date", "time")
        .agg(
            F.count_if("saved").alias("saved_runs"),
            F.count_if(_is_unfinished()).alias("unfinished_runs"),
        )
        .filter(F.col("saved_runs") > 0)
    )


def get_current_runs(runs: DataFrame) -> DataFrame:
    """Return each area's latest successful run, its age, and the number of unfinished attempts since then."""
    latest_runs = max_row_per_key(runs.filter("saved"), ["area"], ["run_at", "run_id"])
    attempts = runs.select("area", "saved", F.col("run_at").alias("attempted_at"))
    is_after_last_success = F.col("run_at").isNull() | (
        F.col("attempted_at") > F.col("run_at")
    )
    as_of_date = runs.agg(F.max("run_at").cast("date")).scalar()
    return (
        join_hot_keys(attempts, latest_runs, ["area"], "left")
        .groupBy("area", "run_id", "run_at")
        .agg(
            F.count_if(_is_unfinished() & is_after_last_success).alias(
                "unfinished_since"
            )
        )
        .select(
            "area",
            "run_id",
            "run_at",
            _run_stamp_columns()["dbtable"].alias("dbtable"),
            F.datediff(as_of_date, F.col("run_at").cast("date")).alias("age_days"),
            "unfinished_since",
        )
    )


def compute_table_statuses(
    runs: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return every table a run may have created, with its ``registered`` flag, ``age_days`` and ``status``.

    An area's latest registered table is ``current`` regardless of age. Other tables are ``recent`` for
    ``retention_days``, with age measured as of the latest run across all areas. After that they are ``expired`` if
    registered and ``orphan`` otherwise.
    """
    stamped_runs = runs.withColumns(_run_stamp_columns())
    tables = stamped_runs.groupBy("dbtable", "area", "date", "time").agg(
        (F.count_if("saved") > 0).alias("registered")
    )
    latest_table_lookup = Lookup.store(
        stamped_runs.filter("saved")
        .groupBy("area")
        .agg(F.max_by("dbtable", "run_at").alias("latest"))
    )
    age_days = F.datediff(
        runs.agg(F.max("run_at").cast("date")).scalar(), F.col("date").cast("date")
    )
    status = (
        F.when(F.col("dbtable") == F.col("latest"), "current")
        .when(F.col("age_days") <= retention_days, "recent")
        .when(F.col("registered"), "expired")
        .otherwise("orphan")
    )
    tables_with_age = latest_table_lookup.join(
        tables, ["area"], spread_by=["dbtable"]
    ).withColumn("age_days", age_days)
    return tables_with_age.withColumn("status", status).drop("latest")


def _run_stamp_columns() -> dict[str, Column]:
    return run_stamp(F.concat("area", F.lit(METRICS_SUFFIX)), F.col("run_at"))


def _is_unfinished() -> Column:
    return ~F.col("saved").eqNullSafe(True)


def latest_published_run(spark: SparkSession, location: str) -> DataFrame:
    """Return the table each area's dashboard should read, its age, and the number of failed runs since."""
    return get_current_runs(Tables(spark, location).runs)

"""Task and partition sizing for report data.

A report takes about 7 bytes in Parquet but over 100 in a sort or a hash table. Spark sizes tasks by compressed bytes,
so by default each task would get over ten million rows.
"""

from collections.abc import Callable, Sequence
from math import ceil
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from casecurve.folders import file_size, parquet_rows
from casecurve.session import get_shuffle_partitions

# About one million reports in Parquet.
TASK_BYTES = 8 * 2**20

# Sorted or rarely changing reports compress far better but need as much sort memory, so sorts also have a row limit.
TASK_ROWS = 500_000

# Aggregating by location and day can create one group per input row, regardless of the compressed input size.
SUMMED_ROWS = 1_000_000

SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
INITIAL_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

_MAX_SAMPLED_FILES = 100


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for ``rows`` from its input file sizes, sampling the files if there are many."""
    return _estimate_partitions(
        rows.sparkSession, rows.inputFiles(), file_size, TASK_BYTES
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to keep partition size bounded."""
    spark = rows.sparkSession
    num_partitions = max(
        estimate_task_count(rows), _estimate_partitions_by_rows(rows, TASK_ROWS)
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def set_small_task_defaults(spark: SparkSession) -> None:
    """Set small scan and shuffle partition sizes, unless the session already configures them."""
    for key, value in SMALL_TASK_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_session_for_input(rows: DataFrame) -> None:
    """Apply ``set_small_task_defaults`` and raise scan and initial shuffle partition counts to fit ``rows``.

    Spark coalesces partitions that turn out to be small.
    """
    spark = rows.sparkSession
    num_partitions = _estimate_partitions_by_rows(rows, SUMMED_ROWS)
    set_small_task_defaults(spark)
    _ensure_setting_at_least(
        spark, SCAN_TASKS_SETTING, num_partitions, spark.sparkContext.defaultParallelism
    )
    _ensure_setting_at_least(
        spark,
        INITIAL_TASKS_SETTING,
        max(num_partitions, estimate_task_count(rows)),
        get_shuffle_partitions(spark),
    )


def _ensure_setting_at_least(
    spark: SparkSession, key: str, minimum: int, default: int
) -> None:
    if minimum > int(spark.conf.get(key, None) or default):
        spark.conf.set(key, minimum)


def _estimate_partitions_by_rows(rows: DataFrame, share: int) -> int:
    # Hive and similar engines write Parquet files without an extension, so don't infer the format from the name.
    return _estimate_partitions(
        rows.sparkSession, rows.inputFiles(), parquet_rows, share
    )


def _estimate_partitions(
    spark: SparkSession,
    files: Sequence[str],
    size_fn: Callable[[SparkSession, str], int],
    share: int,
) -> int:
    """Estimate how many partitions of size ``share`` the ``files`` need, as measured by ``size_fn`` (at least 1)."""
    sampled_sizes = [
        size_fn(spark, file)
        for file in sorted(files)[:: len(files) // _MAX_SAMPLED_FILES + 1]
    ]
    return ceil(fmean(sampled_sizes) * len(files) / share) if any(sampled_sizes) else 1

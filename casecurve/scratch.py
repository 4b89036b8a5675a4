"""Materialize intermediate results in the cluster's shared folder, where they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casecurve.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A task falls back to sorting its remaining rows by partition only when it reaches this many open file writers.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(create_local_temp_folder())
    return sc.getCheckpointDir()


def create_local_temp_folder() -> str:
    """Create a local temporary folder that is deleted on process exit. Not suitable for use on a cluster."""
    folder = tempfile.mkdtemp(prefix="casecurve-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared folder. Data written there is kept for the lifetime of the application."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark), purpose).path}/{purpose}"


def write_unsorted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet to a new path. Concurrent writers avoid buffering rows when there are few partitions."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        if partition_by and conf.get(OPEN_FILES_SETTING, None) is None:
            conf.set(OPEN_FILES_SETTING, OPEN_FILES)
            stack.callback(conf.unset, OPEN_FILES_SETTING)
        df.write.parquet(path, partitionBy=list(partition_by))


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    write_unsorted(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a checkpoint, a written table has accurate size statistics. Downstream joins therefore choose their
    strategy from the actual size, and estimation errors do not compound across the iterations of a job.
    """
    return write_and_read(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column, path: str | None = None
) -> tuple[DataFrame, list]:
    """Materialize ``df``, at ``path`` if given, and compute ``aggregates`` over all rows in the same Spark job."""
    observation = Observation()
    observed = df.observe(
        observation,
        *(aggregate.alias(f"total_{i}") for i, aggregate in enumerate(aggregates)),
    )
    materialized = write_and_read(
        observed, path or new_scratch_path(df.sparkSession, "rows")
    )
    return materialized, list(observation.get.values())


def materialize_with_count(
    df: DataFrame, condition: str = "true", path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df``, at ``path`` if given, and count the rows matching a SQL condition in the same Spark job."""
    materialized, (count,) = materialize_with_metrics(
        df, F.count_if(F.expr(condition)), path=path
    )
    return materialized, count


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block, so long-running jobs do not accumulate scratch files."""
    folder = TemporaryFolder(
        df.sparkSession, get_shared_folder(df.sparkSession), "staged"
    )
    try:
        yield write_and_read(df, f"{folder.path}/rows")
    finally:
        folder.remove()

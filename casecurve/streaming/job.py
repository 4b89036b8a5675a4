"""Base class for streaming jobs: a file source, checkpointing, and exactly-once micro-batch processing.

Reports can be months late and none may be dropped, so there is no watermark that would let Spark evict
state. The jobs therefore avoid Spark's state store, which would grow without bound. State is kept in
the target table instead, and each micro-batch shuffles and writes only the rows that it affects.
"""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casecurve.folders import HadoopFolder
from casecurve.functions.dates import arrived_between
from casecurve.scratch import new_scratch_path, write_unsorted
from casecurve.sinks.dated_table import DatedTable
from casecurve.sizing import set_small_task_defaults
from casecurve.sources.schemas import SCHEMAS

REPLAY_DELIVERIES = 3

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class CheckpointError(RuntimeError):
    """Raised when a job's checkpoint does not match its tables, so it cannot tell which files were ingested."""


class StreamJob(ABC):
    """A job that streams the Parquet files of one input table. ``path`` holds its checkpoint and output tables."""

    input_table = "daily_reports"
    arrival_column = "last_update"
    table: DatedTable

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Runs in the streaming query, so filters are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, change_id: str) -> None:
        """Write a prepared micro-batch. After a restart, the same batch may be retried with the same ``change_id``."""

    def tables(self) -> list[DatedTable]:
        """Return all tables that ``apply`` writes to."""
        return [self.table]

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(
        self,
        landing_path: str,
        *,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and stream from ``landing_path``, up to ``max_files`` files per micro-batch.

        With an ``interval`` such as ``"10 minutes"`` the query runs until it is stopped. Without one it ends
        after processing the available files. If the checkpoint was lost, replaced or rolled back, the job raises
        ``CheckpointError`` rather than skip or reprocess files; start it in a new directory to rebuild its tables.
        """
        self._require_own_checkpoint()
        set_small_task_defaults(self.spark)
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(reader.parquet(landing_path))
            .writeStream.foreachBatch(self._store)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def replay(
        self, history_df: DataFrame, num_deliveries: int = REPLAY_DELIVERIES
    ) -> DataFrame:
        """Replay a full table through a new job in arrival order and return the result.

        The table is split into ``num_deliveries`` deliveries of roughly equal size. The stream stops after
        each one and resumes from its checkpoint.
        """
        if num_deliveries < 2:
            raise ValueError(
                f"A replay needs at least two deliveries, not {num_deliveries}"
            )
        arrival_col = self.arrival_column
        quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
        (cutoffs,) = history_df.agg(
            F.percentile_approx(arrival_col, quantiles, accuracy=100)
        ).first()
        delivery_col = sum(
            (
                F.when(arrived_between(cutoff, None, arrival_col), 1).otherwise(0)
                for cutoff in cutoffs or []
            ),
            F.lit(0),
        )
        staging_dir = HadoopFolder(
            self.spark, new_scratch_path(self.spark, "deliveries")
        )
        write_unsorted(
            history_df.withColumn("held", delivery_col), staging_dir.path, ["held"]
        )
        for delivery_id in sorted(
            int(name.removeprefix("held=")) for name in staging_dir.find("held=*")
        ):
            staging_dir.move(f"held={delivery_id}", f"landed-{delivery_id}")
            self.start(f"{staging_dir.path}/landed-*").awaitTermination()
        return self.result()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, f"{self._stream_id()}/{batch_id:012}")

    def _stream_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata, if any. Batch IDs are unique only within a query ID."""
        checkpoint = HadoopFolder(self.spark, f"{self.path}/checkpoint")
        return (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.find_last("metadata")
            else None
        )

    def _require_own_checkpoint(self) -> None:
        checkpoint = HadoopFolder(self.spark, f"{self.path}/checkpoint")
        for last_change_id in filter(
            None, (table.last_change_id() for table in self.tables())
        ):
            stream_id, _, batch_id = last_change_id.rpartition("/")
            if stream_id != self._stream_id() or not checkpoint.find_last(
                f"offsets/{int(batch_id)}"
            ):
                raise CheckpointError(
                    f"The tables in {self.path} hold batch {last_change_id}, which the checkpoint there does not know. "
                    "Restore the checkpoint, or start the job in a new folder to rebuild the tables."
                )

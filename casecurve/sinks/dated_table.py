"""A Parquet table partitioned by month or day, with atomic commits.

Overwriting partitions in place loses data if a job fails between the delete and the write. Instead, each commit
writes its rows to a new folder and then adds a small JSON snapshot listing the folders that make up the
table. Nothing is overwritten, readers never see a partial commit, and a failed job can safely be
rerun. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial, reduce
from math import ceil
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecurve.columns import DATE_PARTITION_COLUMNS
from casecurve.folders import HadoopFolder, RunFolder
from casecurve.functions.dates import Period, date_partition_values, month_start
from casecurve.operators.joins import (
    Lookup,
    find_new_distinct_rows,
    anti_join_null_safe,
)
from casecurve.operators.key_filter import repeats_combined
from casecurve.operators.ranking import max_row_per_key
from casecurve.scratch import staged
from casecurve.sizing import estimate_task_count
from casecurve.sources.schemas import create_empty_df

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# A partition is compacted into a single write after this many upserts, which bounds read amplification.
MAX_UPSERTS = 32

_MAX_CONCURRENT_MERGES = 16
_NULL_DATE_PARTITION = "none"
_VERSION = "_version"


@dataclass
class _Snapshot:
    """Table state after a commit, including each partition's write folders and the latest change ID."""

    version: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    last_change_id: str = ""
    marks: dict[str, str] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)

    def has_applied(self, change_id: str | None) -> bool:
        return change_id is not None and change_id <= self.last_change_id


class DatedTable:
    """A table at ``path``, partitioned by the year, month and optionally day of ``date_column``.

    Partition names such as ``year=2020/month=07`` sort chronologically; rows with a null date get their own
    partition. For idempotent writes, pass a ``change_id`` string that sorts after all earlier ones, such as
    a timestamp or a zero-padded batch number. A commit whose ID does not is treated as a replay and skipped.

    If the table has a ``key``, it must determine the date, and reads return only the last written row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        date_column: str = "report_date",
        by_day: bool = False,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._layout = {
            "schema": self.schema.toDDL(),
            "date_column": date_column,
            "by_day": by_day,
            "key": self.key,
        }
        self._folder = HadoopFolder(spark, path)
        self._own_writes: list[RunFolder] = []
        self._parts = DATE_PARTITION_COLUMNS if by_day else DATE_PARTITION_COLUMNS[:2]
        self._any_partition = "/".join(f"{name}=*" for name in self._parts)
        self._day = F.col(date_column).cast("date")
        self._partition_start = self._day if by_day else month_start(self._day)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path``, using the layout stored in its current snapshot."""
        layout = _load_current_snapshot(HadoopFolder(spark, path)).layout
        if not layout:
            raise FileNotFoundError(f"No table is stored in {path}")
        return cls(spark, path, **layout)

    def last_change_id(self) -> str:
        """Return the latest committed change ID, or an empty string if there is none."""
        return _load_current_snapshot(self._folder).last_change_id

    def has_applied(self, change_id: str | None) -> bool:
        """Return whether a commit with this ID would be skipped as already applied."""
        return _load_current_snapshot(self._folder).has_applied(change_id)

    def marks(self) -> dict[str, str]:
        """Return the commit metadata from the most recent ``replace`` that passed ``marks``."""
        return _load_current_snapshot(self._folder).marks

    def partitions(self) -> list[str]:
        """Return the non-empty partitions in chronological order."""
        return sorted(_load_current_snapshot(self._folder).writes)

    def partition_of(self, day: date | None) -> str:
        """Return the partition name for a date."""
        values = (
            day.isoformat().split("-")
            if day
            else [_NULL_DATE_PARTITION] * len(self._parts)
        )
        return "/".join(
            f"{name}={value}" for name, value in zip(self._parts, values, strict=False)
        )

    def month_of(self, partition: str) -> date:
        """Return the first day of a partition's month. Not valid for the null-date partition."""
        year, month, *_ = (
            int(segment.partition("=")[2]) for segment in partition.split("/")
        )
        return date(year, month, 1)

    def partitions_of(
        self, rows: DataFrame, *aggregates: Column
    ) -> dict[str, dict[date | None, list]]:
        """Map each partition in ``rows`` to its per-day ``aggregates``, which default to the row count.

        Only one row per day is collected to the driver, so the result stays small.
        """
        partitions = {}
        for day, *values in (
            rows.groupBy(self._day).agg(*(aggregates or [F.count("*")])).collect()
        ):
            partitions.setdefault(self.partition_of(day), {})[day] = values
        return partitions

    def partitions_in(self, period: Period) -> list[str]:
        """Return the existing partitions that overlap a period."""
        first = self.partition_of(period.first)
        last = self.partition_of(period.last)
        return [
            partition for partition in self.partitions() if first <= partition <= last
        ]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active Parquet folders for the given partitions, or for the whole table."""
        return [
            folder
            for folders in self._folders_of(partitions).values()
            for folder in folders
        ]

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the data file sizes in bytes for each partition."""
        return {
            partition: [
                size
                for folder in folders
                for size in HadoopFolder(self.spark, folder).sizes("*.parquet")
            ]
            for partition, folders in self._folders_of(None).items()
        }

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted folders. They are safe to delete while no job is using the table."""
        all_folders = {
            f"{self._folder.path}/{folder}"
            for folder in self._folder.find(f"data/*/{self._any_partition}")
        }
        return sorted(all_folders - set(self.folders()))

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given partitions, or the whole table, at the current snapshot. Later commits are not visible.

        ``key_filter`` is applied before any shuffle and must filter on key columns only.
        """
        folder_groups = self._folders_of(partitions).values()
        upserted_groups = [
            group for group in folder_groups if self.key and len(group) > 1
        ]
        plain_folders = [
            folder
            for group in folder_groups
            if group not in upserted_groups
            for folder in group
        ]
        dfs = (
            [self._read_upserted(upserted_groups, key_filter)]
            if upserted_groups
            else []
        )
        if plain_folders or not upserted_groups:
            plain_df = (
                key_filter(self._scan(plain_folders))
                if key_filter
                else self._scan(plain_folders)
            )
            dfs.append(plain_df.select(*self.schema.names))
        return reduce(DataFrame.union, dfs)

    def read_period(self, period: Period | None) -> DataFrame:
        """Read the rows in ``period`` with partition pruning, or all rows if it is None."""
        if period is None:
            return self.read()
        start_date, end_date = (
            F.lit(day.isoformat()).cast("date") for day in (period.first, period.last)
        )
        return self.read(self.partitions_in(period)).filter(
            self._day.between(start_date, end_date)
        )

    def read_matching(self, lookup_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Semi-join the table with a materialized ``lookup_df`` on ``columns``, which must include the date column."""
        if not self.partitions():
            return self.read()
        keys_df = lookup_df.select(*columns)
        partitions = self.partitions_of(keys_df, *Lookup.size_columns(keys_df))
        sizes_by_day = {
            day: size for days in partitions.values() for day, size in days.items()
        }
        lookup = Lookup.of_parts(keys_df, sizes_by_day.values())
        if not lookup.is_small:
            # Only keys whose date exists in the table can match. Distinct dates are few enough to collect.
            stored_days = {
                day
                for (day,) in self._scan(self.folders(partitions))
                .select(self._day)
                .distinct()
                .collect()
            }
            may_match = self._day.isNull() | self._day.cast("string").isin(
                [day.isoformat() for day in stored_days if day]
            )
            candidate_sizes = [
                size
                for day, size in sizes_by_day.items()
                if day is None or day in stored_days
            ]
            lookup = Lookup.of_parts(keys_df.filter(may_match), candidate_sizes)
        return self.read(partitions, lambda rows: lookup.sift(rows, columns, "semi"))

    def append(
        self, rows: DataFrame, change_id: str | None = None, *, regroup: bool = True
    ) -> None:
        """Append ``rows`` to the table."""
        self.replace((), rows, change_id, regroup=regroup)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        change_id: str | None = None,
        *,
        regroup: bool = True,
        marks: Mapping[str, str] | None = None,
    ) -> None:
        """Drop ``partitions``, append ``rows`` and store ``marks`` as metadata, all in one atomic commit.

        ``regroup`` adds a rebalance shuffle to avoid small files. Input already partitioned by date can skip it.
        """
        output_df = (
            self._regrouped(rows) if regroup else self._with_partition_columns(rows)
        )
        self._commit(partitions, output_df, change_id, marks)

    def upsert(
        self, rows: DataFrame, change_id: str | None = None, *, regroup: bool = True
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Only these rows are written (merge-on-read)."""
        if not self.key:
            raise ValueError(f"{self._folder.path} has no key to upsert by")
        self.append(rows, change_id, regroup=regroup)
        if to_compact := [
            name
            for name, folders in self._folders_of(None).items()
            if len(folders) > MAX_UPSERTS
        ]:
            self.replace(to_compact, self.read(to_compact))

    def fold(
        self,
        rows: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        *,
        only_repeats: bool = False,
    ) -> None:
        """Incrementally aggregate ``rows`` into the table, upserting only the keys whose result changes.

        ``agg_fn`` must return one row per key. It is applied to the incoming rows, and then to the union of that
        result and the existing rows for those keys. With ``only_repeats``, only duplicate keys are aggregated; rows
        with a unique key are written unchanged, without a shuffle. This suits input read directly from files.
        """
        with (
            repeats_combined(rows, self.key, agg_fn)
            if only_repeats
            else nullcontext(agg_fn(rows))
        ) as aggregated_df:
            if not self.partitions():
                self.upsert(aggregated_df, change_id, regroup=not only_repeats)
                return
            with staged(aggregated_df) as incoming_df, staged(
                self.read_matching(incoming_df, self.key)
            ) as existing_df:
                matched_df, new_df = Lookup.measure(
                    existing_df.select(*self.key)
                ).split(incoming_df, self.key)
                changed_df = find_new_distinct_rows(
                    agg_fn(existing_df.unionByName(matched_df)), existing_df
                )
                self.upsert(
                    new_df.unionByName(changed_df),
                    change_id,
                    regroup=estimate_task_count(incoming_df) == 1,
                )

    def exchange(
        self,
        deletes_df: DataFrame,
        keys: Sequence[str],
        inserts_df: DataFrame,
        change_id: str | None = None,
    ) -> None:
        """Delete rows matching ``deletes_df`` on ``keys`` and add ``inserts_df``. Both need the date column."""
        affected_partitions = (
            self.partitions_of(deletes_df) if self.partitions() else []
        )
        # Existing rows are already grouped by partition, so with few deletes the rest are copied without a shuffle.
        retained_df = self._with_partition_columns(
            anti_join_null_safe(self.read(affected_partitions), deletes_df, keys)
        )
        self._commit(
            affected_partitions,
            retained_df.union(self._regrouped(inserts_df)),
            change_id,
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact only the partitions whose average file size is below half of ``target_bytes``.

        Small files are mostly overhead, so the merged files may still be undersized and need another pass.
        """
        while target_file_counts := {
            partition: ceil(sum(sizes) / target_bytes)
            for partition, sizes in self.file_sizes().items()
            if len(sizes) > ceil(2 * sum(sizes) / target_bytes)
        }:
            self._change(
                target_file_counts, partial(self._write_merged, target_file_counts)
            )

    def release(self) -> None:
        """Delete the unused folders written by this instance. Call only when no reader needs an older snapshot.

        Folders from earlier runs are never deleted; ``unused_folders`` lists them for the storage owner to clean up.
        """
        active_folders = set(self.folders())
        for write_folder in self._own_writes:
            for partition in write_folder.find(self._any_partition):
                if f"{write_folder.path}/{partition}" not in active_folders:
                    write_folder.remove_part(partition)
        self._own_writes = [
            folder
            for folder in self._own_writes
            if folder.find_last(self._any_partition)
        ]

    def _folders_of(self, partitions: Collection[str] | None) -> dict[str, list[str]]:
        return {
            partition: [
                f"{self._folder.path}/{write_path}/{partition}"
                for write_path in write_paths
            ]
            for partition, write_paths in _load_current_snapshot(
                self._folder
            ).writes.items()
            if partitions is None or partition in partitions
        }

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_VERSION, "long")
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _read_upserted(
        self,
        folder_groups: Sequence[Sequence[str]],
        key_filter: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        """Return the latest row per key, given one group of folders for each partition with multiple writes."""
        base_folders = [group[0] for group in folder_groups]
        delta_folders = [folder for group in folder_groups for folder in group[1:]]
        if key_filter:
            return self._last_written(
                key_filter(self._scan(base_folders + delta_folders))
            )
        # From each partition's main write, shuffle only the rows that may share a key with another write.
        main_folders = [self._main_write(group) for group in folder_groups]
        other_df = self._scan(
            [
                folder
                for folder in base_folders + delta_folders
                if folder not in main_folders
            ]
        )
        other_keys = Lookup.measure(other_df.select(*self.key))
        if other_keys.is_small:
            unmatched_df = other_keys.sift(self._scan(main_folders), self.key, "anti")
            # A base row is always superseded by a matching row in another write, so it need not be read.
            overlap_df = other_keys.sift(
                self._scan(
                    [folder for folder in main_folders if folder not in base_folders]
                ),
                self.key,
                "semi",
            )
        else:
            overlap_df, unmatched_df = other_keys.screen(
                self._scan(main_folders), self.key
            )
        return unmatched_df.select(*self.schema.names).union(
            self._last_written(other_df.union(overlap_df))
        )

    def _main_write(self, folders: Sequence[str]) -> str:
        """Return a partition's largest folder. The first is weighted double because it needs half as many scans."""
        sizes = {
            folder: sum(HadoopFolder(self.spark, folder).sizes("*.parquet"))
            for folder in folders
        }
        sizes[folders[0]] *= 2
        return max(sizes, key=sizes.get)

    def _last_written(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        return max_row_per_key(rows, self.key, [_VERSION, *value_columns]).select(
            *self.schema.names
        )

    def _with_partition_columns(self, rows: DataFrame) -> DataFrame:
        data_columns = (
            F.col(column.name).cast(column.dataType) for column in self.schema
        )
        partition_values = date_partition_values(self._partition_start)
        return rows.select(
            *data_columns,
            *(
                F.coalesce(partition_values[name], F.lit(_NULL_DATE_PARTITION)).alias(
                    name
                )
                for name in self._parts
            ),
        )

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Add partition columns and rebalance, so small partitions get one file and large ones span many tasks."""
        return self._with_partition_columns(rows).hint("rebalance", *self._parts)

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return (
            rows.withColumn(_VERSION, F.lit(version).cast("bigint"))
            if self.key
            else rows
        )

    def _write_merged(
        self, target_file_counts: Mapping[str, int], path: str, version: int
    ) -> None:
        """Coalesce each partition to its target file count and write it, without a shuffle or a sort.

        Each partition is a separate job, because Spark runs a union of single-task DataFrames as a single task.
        """

        def compact_partition(partition: str) -> None:
            coalesced_df = self.read([partition]).coalesce(
                target_file_counts[partition]
            )
            self._stamped(coalesced_df, version).write.parquet(f"{path}/{partition}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MERGES) as pool:
            for future in [
                pool.submit(
                    inheritable_thread_target(self.spark)(compact_partition), name
                )
                for name in target_file_counts
            ]:
                future.result()

    def _commit(
        self,
        dropped_partitions: Collection[str],
        rows: DataFrame,
        change_id: str | None,
        marks: Mapping[str, str] | None = None,
    ) -> None:
        def write_rows(path: str, version: int) -> None:
            self._stamped(rows, version).write.mode("append").partitionBy(
                *self._parts
            ).parquet(path)

        self._change(dropped_partitions, write_rows, change_id, marks)

    def _change(
        self,
        dropped_partitions: Collection[str],
        write_fn: Callable[[str, int], None],
        change_id: str | None = None,
        marks: Mapping[str, str] | None = None,
    ) -> None:
        """Write the next version to a new folder with ``write_fn``, and commit its snapshot only afterwards."""
        snapshot = _load_current_snapshot(self._folder)
        if snapshot.has_applied(change_id):
            log.info("%s already has change %s", self._folder.path, change_id)
            return
        version = snapshot.version + 1
        write_folder = RunFolder(self.spark, f"{self._folder.path}/data", "write")
        self._own_writes.append(write_folder)
        write_fn(write_folder.path, version)
        writes = {
            partition: paths
            for partition, paths in snapshot.writes.items()
            if partition not in dropped_partitions
        }
        for partition in write_folder.find(self._any_partition):
            writes[partition] = [
                *writes.get(partition, []),
                write_folder.path.removeprefix(f"{self._folder.path}/"),
            ]
        marks = snapshot.marks if marks is None else dict(marks)
        new_snapshot = _Snapshot(
            version, writes, change_id or snapshot.last_change_id, marks, self._layout
        )
        self._folder.create_text(
            f"snapshots/{version:010}.json", json.dumps(asdict(new_snapshot))
        )


def read_dated_table(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read the current snapshot of the ``DatedTable`` at ``path``, optionally filtered to a ``period``."""
    return DatedTable.open(spark, path).read_period(period)


def _load_current_snapshot(table: HadoopFolder) -> _Snapshot:
    latest_path = table.find_last("snapshots/*.json")
    return (
        _Snapshot(**json.loads(table.read_text(latest_path)))
        if latest_path
        else _Snapshot()
    )

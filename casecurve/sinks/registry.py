"""Registry of published tables. Readers discover tables here, so they never see a partially written one.

Entries are keyed by table name. Any number of jobs can register concurrently, even for the same table.
"""

import json
from abc import ABC, abstractmethod
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.folders import HadoopFolder
from casecurve.sinks.database import Database
from casecurve.sources.schemas import create_empty_df

RUN_FIELDS = "date string, time string, dbtable string"


class Run(NamedTuple):
    """A registry entry: the ``date`` (yyyy-MM-dd) and ``time`` (HHmm) of a run, and its output table."""

    date: str
    time: str
    dbtable: str

    @classmethod
    def at(cls, prefix: str, run_time: datetime) -> "Run":
        """Create a run for the table ``<prefix>_<yyyyMMdd>_<HHmm>``. Runs in the same minute are equal."""
        return cls(
            f"{run_time:%Y-%m-%d}",
            f"{run_time:%H%M}",
            f"{prefix}_{run_time:%Y%m%d_%H%M}",
        )


class Registry(ABC):
    """Base class for registries, which hold one entry per published table."""

    @abstractmethod
    def register(self, run: Run) -> None:
        """Register a run. Idempotent: registering it again has no effect."""

    @abstractmethod
    def entries(self) -> DataFrame:
        """Return all entries, with one column per ``Run`` field."""

    def runs_of(self, prefix: str) -> DataFrame:
        """Return the entries for a job's table ``prefix``, newest first."""
        run_prefix = F.regexp_replace("dbtable", r"_[0-9]{8}_[0-9]{4}\z", "")
        return self.entries().filter(run_prefix == prefix).orderBy(F.desc("dbtable"))


@dataclass(frozen=True)
class FolderRegistry(Registry):
    """A registry backed by a folder with one JSON file per entry."""

    spark: SparkSession
    path: str

    def register(self, run: Run) -> None:
        with suppress(FileExistsError):
            HadoopFolder(self.spark, self.path).create_text(
                f"{run.dbtable}.json", json.dumps(run._asdict())
            )

    def entries(self) -> DataFrame:
        if not HadoopFolder(self.spark, self.path).find_last("*.json"):
            return create_empty_df(self.spark, RUN_FIELDS)
        return self.spark.read.json(self.path, RUN_FIELDS, pathGlobFilter="*.json")

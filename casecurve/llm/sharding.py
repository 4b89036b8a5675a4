"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots of a prime-sized lookup table, and the shards claim their next free
slot in round-robin order. Their slot counts differ by at most one, and adding or removing a shard leaves nearly all
slots of the other shards unchanged. A document is assigned to the shard that owns the slot its key hashes to.

The table depends only on the shard names. Documents are processed with built-in Spark functions only.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.llm.corpus import select_typed_columns
from casecurve.scratch import write_and_read

TABLE_SLOTS = 65_537

# Caps the size of the broadcast table, while still allowing 100 slots per shard for 20,000 shards.
MAX_TABLE_SLOTS = 2**21


@dataclass(frozen=True)
class ShardTable:
    """The Maglev lookup table for the named ``shards``. With 100 or more slots each, they are balanced to within 1%."""

    shards: Sequence[str]
    n_slots: int = TABLE_SLOTS

    def __post_init__(self) -> None:
        if (
            not self.shards
            or len(set(self.shards)) < len(self.shards)
            or not all(self.shards)
        ):
            raise ValueError(
                "There must be at least one shard, and each needs a name of its own"
            )
        is_prime = self.n_slots > 1 and all(
            self.n_slots % divisor for divisor in range(2, isqrt(self.n_slots) + 1)
        )
        if not is_prime or not len(self.shards) <= self.n_slots <= MAX_TABLE_SLOTS:
            raise ValueError(
                f"{self.n_slots} is not a prime from {len(self.shards)} to {MAX_TABLE_SLOTS}"
            )

    @classmethod
    def numbered(cls, n_shards: int, n_slots: int = TABLE_SLOTS) -> Self:
        """Create a table with shards named ``00000``, ``00001`` and so on."""
        return cls([f"{index:05}" for index in range(n_shards)], n_slots)

    def owners(self) -> list[str]:
        """Return the shard that owns each slot. Shards are sorted by name, so their input order does not matter."""
        preferences = {shard: self._preferences(shard) for shard in sorted(self.shards)}
        owners = [""] * self.n_slots
        for shard, slots in islice(cycle(preferences.items()), self.n_slots):
            owners[next(slot for slot in slots if not owners[slot])] = shard
        return owners

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame of ``slot`` and ``shard``, exploded from a single literal."""
        shard_indices = {shard: str(index) for index, shard in enumerate(self.shards)}
        owners = F.split(
            F.lit(",".join(shard_indices[shard] for shard in self.owners())), ","
        )
        slots = spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "number")
        )
        return slots.select(
            "slot",
            F.get(F.lit(list(self.shards)), F.col("number").cast("int")).alias("shard"),
        )

    def _preferences(self, shard: str) -> Iterator[int]:
        """Permute the slots by a hashed offset and stride. The size is prime, so any stride visits each slot once."""
        digest = sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.n_slots
        stride = int.from_bytes(digest[8:16]) % (self.n_slots - 1) + 1
        return ((offset + step * stride) % self.n_slots for step in range(self.n_slots))


def assign_shards(docs: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column to ``docs`` without a shuffle, preserving all rows and columns.

    The ``key`` is hashed as a string, so its numeric type does not matter. Rows with equal keys, including duplicate
    rows, go to the same shard, as do all rows with a null key. No other column is inspected, so null, empty and very
    long texts pass through unchanged. An existing ``shard`` column is replaced. Empty input returns no rows.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(table.n_slots)).cast("int").alias("slot")
    with_slot = (
        select_typed_columns(docs, **{key: "string"})
        .toDF("key", "row")
        .select("row", slot)
    )
    with_shard = with_slot.join(
        F.broadcast(table.to_frame(docs.sparkSession)), "slot"
    ).select("row.*", "shard")
    original_cols = (
        F.col(column).alias(name)
        for column, name in zip(with_shard.columns, docs.columns)
        if name.lower() != "shard"
    )
    return with_shard.select(*original_cols, "shard")


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet partitioned by shard, and read it back.

    Rows are shuffled once. A small shard becomes one file, and a large one is written by many tasks.
    """
    return write_and_read(
        assign_shards(docs, table, key).hint("rebalance", "shard"), path, ["shard"]
    )

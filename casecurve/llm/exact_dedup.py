"""Exact deduplication using content-defined chunking, implemented with built-in Spark functions only.

Chunk boundaries depend on the content, so a passage is split into the same chunks in any document that contains it.
Identical chunks share one identifier, and a text's recipe is the ordered list of its chunk identifiers. Two texts are
equal if and only if their recipes are equal. Text is shuffled only once, as chunks that each task has already
deduplicated; all later stages shuffle only recipes.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecurve.llm.corpus import (
    DOCUMENT_KEY,
    as_documents,
    select_representatives,
    filter_kept_documents,
)
from casecurve.operators.joins import Lookup
from casecurve.scratch import materialize

# Whitespace ignored when comparing texts: space, tab, line feed, vertical tab, form feed, carriage return.
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"

_BOUNDARY_BYTES = 4


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and hashing parameters. None of them affects which texts are considered duplicates.

    A chunk ends at the first boundary after ``min_bytes``, or at ``max_bytes`` if there is none. A boundary follows
    four bytes that each fall in a fixed pseudo-random quarter of the byte values, so about one position in 256
    matches. The lead byte of a multi-byte character is skipped because it barely varies within a script.
    """

    min_bytes: int = 512
    max_bytes: int = 4096
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if (
            not _BOUNDARY_BYTES <= self.min_bytes <= self.max_bytes
            or not 1 <= self.digest_bits <= 64
        ):
            raise ValueError(
                f"Chunks need {_BOUNDARY_BYTES} <= min_bytes <= max_bytes, and digests 1 to 64 bits"
            )

    def cut(self, text: Column) -> Column:
        """Split a text's UTF-8 bytes into chunks, each represented as a string with one character per byte."""
        body = f".{{{self.min_bytes - _BOUNDARY_BYTES},{self.max_bytes - _BOUNDARY_BYTES}}}?"
        boundary = r"[\xc0-\xff]?+".join(
            _boundary_byte_class(seed) for seed in range(_BOUNDARY_BYTES)
        )
        pattern = f"(?s){body}{boundary}|.{{1,{self.max_bytes}}}"
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
        )

    def digest(self, chunk: Column) -> Column:
        """Return a short hash of a chunk. Hashes can collide, so matches must be confirmed by comparing bytes."""
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.digest_bits)


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose texts are identical after removing ``IGNORED_CHARACTERS``.

    Returns one row per input row: ``doc_id``, its group's ``keep_id``, the ``group_size`` in rows, a ``kept`` flag,
    the ``text_sha256`` of the normalised text, its ``recipe`` and its ``text_hash``.
    The document with the most characters is kept; ties are broken by the smallest id, with nulls last.

    Null, empty and blank texts form one group. Texts are compared in full, regardless of length. Rows with the same
    id and text get the same result. Empty input returns no rows, and extra columns are ignored.
    """
    grouped = select_representatives(
        materialize(build_chunk_recipes(docs, chunking)), "recipe", [-F.col("n_chars")]
    )
    return grouped.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "recipe", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row, with all its columns, per ``find_exact_duplicates`` group."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, chunking))


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the ``DOCUMENT_KEY``, ``n_chars``, ``text_sha256`` and ``recipe`` for each input row.

    A chunk identifier consists of its ``digest`` and a ``variant`` number that resolves hash collisions.
    Identifiers are only comparable within a single call.
    """
    chunks = chunk_documents(docs, chunking)
    variants = Lookup.store(_find_hash_collisions(chunks))
    with_variants = variants.join(
        chunks, ["digest", "chunk"], spread_by=[*DOCUMENT_KEY, "place"]
    ).fillna({"variant": 0})
    entry = F.when(
        F.col("place").isNotNull(),
        F.struct("place", F.struct("digest", "variant").alias("identifier")),
    )
    return (
        with_variants.groupBy(*DOCUMENT_KEY, "n_chars", "text_sha256")
        .agg(
            F.sort_array(F.collect_set(entry))["identifier"].alias("recipe"),
            F.count_if(F.zeroifnull("place") == 0).cast("int").alias("repeats"),
        )
        .withColumn("repeat", F.explode(F.array_repeat(F.lit(True), "repeats")))
        .drop("repeats", "repeat")
    )


def chunk_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Explode each normalised text into one row per ``chunk``, with its position (``place``) and ``digest``.

    A blank text produces a single row with a null chunk.
    """
    normalised = F.col("text")
    for character in IGNORED_CHARACTERS:
        normalised = F.replace(normalised, F.lit(character), F.lit(""))
    return (
        as_documents(docs)
        .select(
            *DOCUMENT_KEY, F.length("text").alias("n_chars"), normalised.alias("normal")
        )
        .withColumn("text_sha256", F.sha2("normal", 256))
        .select(
            "*",
            F.posexplode_outer(chunking.cut(F.col("normal"))).alias("place", "chunk"),
        )
        .drop("normal")
        .withColumn("chunk", F.encode("chunk", "ISO-8859-1"))
        .withColumn("digest", chunking.digest(F.col("chunk")))
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a digest, and return all but the first with a ``variant`` number.

    Only distinct chunks are collected per digest, so a very frequent chunk does not grow the aggregation buffer.
    """
    collisions = (
        chunks.groupBy("digest")
        .agg(F.collect_set("chunk").alias("contents"))
        .filter(F.size("contents") > 1)
    )
    variants = collisions.select(
        "digest", F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
    )
    return variants.filter("variant > 0")


def _boundary_byte_class(seed: int) -> str:
    """Build a regex character class with one of every four consecutive byte values, so all scripts get boundaries."""
    byte_values = (
        start + sha256(bytes([seed, start])).digest()[0] % 4
        for start in range(0, 0xC0, 4)
    )
    return "[" + "".join(f"\\x{byte:02x}" for byte in byte_values) + "]"

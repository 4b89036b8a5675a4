"""Token counting with a persistent cache, so that no text is tokenized twice with the same tokenizer.

The cache maps the digest of a normalised text to its token count, and is partitioned by tokenizer version digest.
A run joins its documents' digests to the cache, tokenizes one document per missing digest, and appends those counts
as a new batch. The cache is append-only, so concurrent runs are safe and an interrupted run cannot corrupt it.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.folders import HadoopFolder
from casecurve.llm.corpus import (
    DOCUMENT_KEY,
    as_documents,
    select_representatives,
    filter_kept_documents,
)
from casecurve.llm.tokenizing import Vocabulary
from casecurve.llm.workers import map_texts
from casecurve.operators.joins import Lookup
from casecurve.scratch import materialize, materialize_with_count, write_and_read
from casecurve.sources.schemas import create_empty_df

_CACHE_ENTRY_SCHEMA = "content_digest binary, n_tokens bigint"
_COMPLETION_MARKER = "_FINISHED"


class TokenCountCache:
    """An append-only cache of token counts for one tokenizer, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, vocabulary: Vocabulary):
        self._spark = spark
        self._folder = HadoopFolder(
            spark, f"{path.rstrip('/')}/tokenizer={vocabulary.digest}"
        )

    def entries(self) -> DataFrame:
        """Read ``content_digest`` and ``n_tokens`` from all committed batches. Concurrent runs may leave duplicates."""
        markers = self._folder.find(f"batch=*/{_COMPLETION_MARKER}")
        batch_paths = [
            f"{self._folder.path}/{marker.removesuffix(_COMPLETION_MARKER)}"
            for marker in markers
        ]
        return (
            self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*batch_paths)
            if batch_paths
            else create_empty_df(self._spark, _CACHE_ENTRY_SCHEMA)
        )

    def append(self, entries: DataFrame) -> DataFrame:
        """Write ``entries`` as one batch and read them back. Other readers see the batch only once it is committed."""
        batch_dir = f"batch={uuid4().hex}"
        written = write_and_read(entries, f"{self._folder.path}/{batch_dir}")
        self._folder.create_text(f"{batch_dir}/{_COMPLETION_MARKER}", "")
        return written


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_path: str) -> DataFrame:
    """Count the tokens in each of ``docs`` (``doc_id``, ``text``), without adding special tokens.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``n_bytes`` in
    UTF-8, ``n_tokens``, and ``cached`` (whether the count was in the cache before this call).

    Null and empty texts have zero bytes and zero tokens. Texts are never truncated. Empty input returns no rows
    and leaves the cache unchanged. Extra columns are ignored.
    """
    cache = TokenCountCache(docs.sparkSession, cache_path, vocabulary)
    digest = content_digest(vocabulary)
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    digests = materialize(as_documents(docs).select(*DOCUMENT_KEY, n_bytes, digest))

    cache_hits = Lookup.store(_lookup_cache_entries(digests, cache.entries()))
    joined = cache_hits.join(digests, ["content_digest"], spread_by=DOCUMENT_KEY)
    joined, n_misses = materialize_with_count(
        joined.withColumn("cached", F.isnotnull("n_tokens")), "NOT cached"
    )
    if not n_misses:
        return joined.select("doc_id", "n_bytes", "n_tokens", "cached")

    keep_flags = select_representatives(joined, "content_digest").withColumn(
        "kept", F.expr("kept AND NOT cached")
    )
    token_count = map_texts(
        lambda texts: [len(ids) for ids in vocabulary.encode(texts)], "bigint"
    )
    new_entries = cache.append(
        as_documents(filter_kept_documents(docs, keep_flags)).select(
            digest, token_count.alias("n_tokens")
        )
    )
    new_counts = Lookup.measure(new_entries).renamed("content_digest", "fresh_count")
    return new_counts.join(joined, ["content_digest"], spread_by=DOCUMENT_KEY).select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_tokens", "fresh_count").alias("n_tokens"),
        "cached",
    )


def content_digest(vocabulary: Vocabulary, text_col: str = "text") -> Column:
    """Return the SHA-256 of a text, normalised only in ways that cannot change its token count for this tokenizer."""
    content = F.col(text_col)
    if vocabulary.collapses_white_space:
        content = F.regexp_replace(content, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    return F.unhex(F.sha2(content, 256)).alias("content_digest")


def _lookup_cache_entries(digests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one entry per digest found in the cache. A small run scans a large cache without shuffling it."""
    if entries.isEmpty():
        return entries
    required_digests = Lookup.store(digests.select("content_digest").distinct())
    return required_digests.join(entries, ["content_digest"], "semi").distinct()

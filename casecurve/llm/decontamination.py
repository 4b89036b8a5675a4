"""Detect documents that overlap with a benchmark, to keep evaluation data out of the training set.

The benchmark's word n-grams (windows) are compiled into Wu-Manber tables and broadcast, so the search needs no shuffle.
A benchmark too large for one broadcast is hash-partitioned into blocks, and the corpus is scanned once per block.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.llm.corpus import (
    DOCUMENT_KEY,
    as_documents,
    restore_original_rows,
    select_typed_columns,
)
from casecurve.llm.words import WORD_PATTERN
from casecurve.llm.workers import map_texts
from casecurve.llm.wu_manber import WindowMatcher
from casecurve.operators.joins import Lookup
from casecurve.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Bytes of benchmark text per block. The matcher tables use about 12 times as much memory in each Python worker.
BLOCK_BYTES = 16 * 2**20
_WINDOWS_PER_PASSAGE = 500


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each of ``docs`` (``doc_id``, ``text``) overlaps with the ``benchmark`` (``item_id``, ``text``).

    An item's windows are its n-grams of ``window`` words; a shorter item is a single window. Matching ignores
    punctuation and ASCII case. A document word is a hit if it is part of a match for any window.

    Returns one row per input row, including duplicates and rows with a null ID: ``doc_id``, ``n_words``,
    ``n_hit``, the ``spans`` of hits (``start``, ``end``; zero-based, end-exclusive), the sorted ``item_ids`` as
    strings, and ``contaminated``: true if there are hits and they make up at least ``min_hit_percent`` of the words.

    Null or empty documents and items have no words, and long texts are never truncated. Items with the same ID
    count as one, and a null item ID is treated as the empty string. An empty benchmark matches nothing, an empty
    corpus returns no rows, and extra columns are ignored.
    """
    annotated = _annotate_contamination(
        docs, benchmark, window, min_hit_percent, block_bytes
    )
    span_starts = F.filter(
        "hits", lambda position, i: ~F.get("hits", i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        "hits", lambda position, i: ~F.get("hits", i + 1).eqNullSafe(position + 1)
    )
    spans = F.zip_with(
        span_starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    return annotated.select(
        "doc_id", "n_words", "n_hit", spans.alias("spans"), "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    return restore_original_rows(
        _annotate_contamination(
            docs, benchmark, window, min_hit_percent, block_bytes
        ).filter("NOT contaminated"),
        docs,
    )


def _annotate_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_hit_percent: float,
    block_bytes: int,
) -> DataFrame:
    """Annotate each document with its merged matches from all benchmark blocks."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    documents, matchers = as_documents(docs), _build_matchers(
        benchmark, window, block_bytes
    )
    first_block_matches = _search_column(next(matchers))
    other_block_matches = [
        materialize(
            documents.select(*DOCUMENT_KEY, _search_column(matcher)).filter(
                F.size("found.hits") > 0
            )
        )
        for matcher in matchers
    ]
    match_columns = {name: F.col(f"found.{name}") for name in ("hits", "item_ids")}
    if other_block_matches:
        # The collected set stays small: a document has at most one distinct result per block.
        matches_by_doc = (
            reduce(DataFrame.union, other_block_matches)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("found").alias("further"))
        )
        documents = Lookup.store(matches_by_doc).join(documents, DOCUMENT_KEY)
        match_columns = {
            name: F.coalesce(
                F.sort_array(F.array_union(column, F.flatten(f"further.{name}"))),
                column,
            )
            for name, column in match_columns.items()
        }
    n_words = F.col("found.n_words")
    n_hit = F.size("hits").cast("bigint")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
    summary_columns = {
        "n_words": n_words,
        "n_hit": n_hit,
        "contaminated": is_contaminated,
    }
    return (
        documents.select("*", first_block_matches)
        .withColumns(match_columns)
        .withColumns(summary_columns)
    )


def _search_column(matcher: WindowMatcher) -> Column:
    broadcast_matcher = SparkSession.active().sparkContext.broadcast(matcher)
    result_type = (
        "struct<n_words: bigint, hits: array<bigint>, item_ids: array<string>>"
    )
    return map_texts(
        lambda texts: broadcast_matcher.value.search(texts), result_type
    ).alias("found")


def _build_matchers(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[WindowMatcher]:
    """Split the benchmark into blocks of about ``block_bytes`` and yield one matcher per block, always at least one."""
    total_bytes = F.zeroifnull(F.sum(F.octet_length("passage")))
    passages, (n_bytes,) = materialize_with_metrics(
        _split_into_passages(benchmark, window), total_bytes
    )
    n_blocks = max(1, ceil(n_bytes / block_bytes))
    for block_index in range(n_blocks):
        block = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(n_blocks)) == block_index
        ).toArrow()
        yield WindowMatcher(
            block["item_id"].to_pylist(), block["passage"].to_pylist(), window
        )


def _split_into_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into short passages overlapping by ``window - 1`` words, so that they hash into balanced blocks."""
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    passage = F.array_join(
        F.slice("words", "start", _WINDOWS_PER_PASSAGE + window - 1), " "
    )
    return (
        select_typed_columns(benchmark, item_id="string", text="string")
        .fillna("", ["item_id", "text"])
        .select(
            "item_id",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_PASSAGE))),
        )
        .select("item_id", passage.cast("binary").alias("passage"))
        .distinct()
    )

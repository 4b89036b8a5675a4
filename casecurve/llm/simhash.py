"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Fingerprints within Hamming distance ``r`` match exactly in at least one of any ``r + 1`` disjoint bit blocks. Distinct
fingerprints are therefore bucketed by each block and compared only within a bucket. Oversized buckets are split
recursively in the same way on the remaining bits until all are small enough. No matching pair is missed.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casecurve.llm.bit_planes import BITS, unpack_bits, find_close_pairs
from casecurve.llm.corpus import (
    DOCUMENT_KEY,
    as_documents,
    select_representatives,
    filter_kept_documents,
)
from casecurve.llm.workers import map_texts, prepare_workers
from casecurve.operators.graphs import find_component_leaders, relabel, to_undirected
from casecurve.operators.joins import Lookup
from casecurve.scratch import materialize

HASH_SEED = 42

# A bucket holds the fingerprints for which ``fingerprint & mask == key``.
_BUCKET_KEY = ("mask", "key")
_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` words per shingle, and a Hamming distance threshold of ``max_distance``.

    Buckets larger than ``max_bucket`` are split. This affects performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.max_bucket < 2**self.max_distance
        ):
            raise ValueError(
                "SimHash needs shingle_words >= 1, max_distance >= 0, and max_bucket >= 2 ** max_distance"
            )


def find_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near-duplicate fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (64 bits in a ``bigint``), ``component_id`` (the
    component's smallest id, nulls last), ``component_size`` in rows, ``kept`` (whether the document is the
    representative with that smallest id), and ``text_hash``.

    Null, empty and whitespace-only texts have fingerprint zero, which is matched like any other. Texts are never
    truncated. Rows with the same id and text get the same result. Empty input returns no rows, and extra columns
    are ignored.
    """
    fingerprint = map_texts(
        partial(fingerprints, shingle_words=config.shingle_words), "bigint"
    )
    fingerprinted = materialize(
        as_documents(docs).select(*DOCUMENT_KEY, fingerprint.alias("fingerprint"))
    )
    leaders = find_component_leaders(
        to_undirected(build_spanning_edges(fingerprinted, config))
    )
    groups = select_representatives(
        relabel(
            fingerprinted.withColumn("leader", F.col("fingerprint")), "leader", leaders
        ),
        "leader",
    )
    return groups.selectExpr(
        "doc_id",
        "fingerprint",
        "keep_id AS component_id",
        "group_size AS component_size",
        "kept",
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``find_near_duplicates`` group, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def fingerprints(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of its shingles' XXH64 hashes, with ties giving 0.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    """
    majority_bits = np.zeros((len(texts), BITS), bool)
    for index, text in enumerate(texts):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, start, None) for start in range(shingle_size)),
                strict=False
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        majority_bits[index] = 2 * bit_counts > len(hashes)
    return np.packbits(majority_bits, bitorder="little").view("<i8")


def build_spanning_edges(df: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return edges (``node``, ``neighbor``) with the same connected components as all close ``fingerprint`` pairs.

    Each task reduces its pairs to a spanning forest, so a dense cluster costs one edge per member per bucket.
    """
    prepare_workers(df.sparkSession)
    pending = materialize(df.select("fingerprint").distinct()).withColumn(
        "mask", F.lit(0).cast("bigint")
    )
    masks, final_buckets = [0], []
    while True:
        bucketed = _assign_buckets(pending, masks, config.max_distance + 1)
        bucket_sizes = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized = Lookup.store(
            bucket_sizes.filter(F.col("count") > config.max_bucket).drop("count")
        )
        final_buckets.append(
            oversized.join(bucketed, _BUCKET_KEY, "anti", spread_by=["fingerprint"])
        )
        if not oversized.count:
            break
        pending = materialize(
            oversized.join(bucketed, _BUCKET_KEY, "semi", spread_by=["fingerprint"])
        )
        # Safe to collect: the number of masks is bounded by the ways of splitting 64 bits.
        masks = [mask for (mask,) in oversized.rows.select("mask").distinct().collect()]
    buckets = (
        reduce(DataFrame.union, final_buckets)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        partial(_link_buckets, radius=config.max_distance),
        "node bigint, neighbor bigint",
    )


def _assign_buckets(df: DataFrame, masks: Sequence[int], n_blocks: int) -> DataFrame:
    """Split the bits outside each fingerprint's ``mask`` into blocks, and assign it to one bucket per block."""
    refined_masks_json = json.dumps(
        {mask: _refine_mask(mask, n_blocks) for mask in masks}
    )
    refined_masks = F.from_json(F.lit(refined_masks_json), "map<string, array<bigint>>")
    bucketed = df.select(
        "fingerprint",
        F.explode(refined_masks[F.col("mask").cast("string")]).alias("mask"),
    )
    if len(masks) > 1:
        # Different masks can refine to the same mask, creating duplicates that no further split could separate.
        bucketed = bucketed.distinct()
    return bucketed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    unmasked_bits = np.array(
        [bit for bit in range(BITS) if not mask >> bit & 1], np.int64
    )
    return [
        mask | int(np.bitwise_or.reduce(1 << block))
        for block in np.array_split(unmasked_bits, n_blocks)
    ]


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for nodes, bucket_ends in _iter_complete_buckets(batches):
        roots = _find_component_roots(
            len(nodes), *find_close_pairs(nodes.view(np.uint64), bucket_ends, radius)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "neighbor": nodes[roots[non_roots]]}
        )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input on bucket boundaries, yielding fingerprints and the end offset of each one's bucket."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                remainder,
                [batch[name].to_numpy() for name in (*_BUCKET_KEY, "fingerprint")],
            ]
        )
        bucket_ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        last_boundary = bucket_ends[-1] if len(bucket_ends) else 0
        remainder = rows[:, last_boundary:]
        if last_boundary:
            yield rows[2, :last_boundary], np.repeat(
                bucket_ends, np.diff(bucket_ends, prepend=0)
            )
    if remainder.size:
        yield remainder[2], np.full(remainder.shape[1], remainder.shape[1])


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find on edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots

"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so a single packing plan for the whole corpus is computed from a histogram
of piece lengths, whose size is bounded by the sequence length. Each piece is then assigned a slot by its rank among
pieces of the same length. The plan does not depend on the number of executors or on input partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.corpus import as_documents, select_typed_columns
from casecurve.llm.tokenizing import Vocabulary
from casecurve.llm.workers import map_texts
from casecurve.operators.ranking import add_row_numbers
from casecurve.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECE_FIELDS = {
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
}
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of up to ``capacity`` tokens using best-two-fit.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than a sequence are split: the
    first piece holds the remainder, and the rest are full length.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` in the document, its ``length``, the
    ``ids_crc32`` of its token ids as little-endian 32-bit integers, its ``sequence_id`` (zero-based) and its
    ``offset`` in that sequence. ``with_ids`` adds the ``ids`` column, which ``assemble_sequences`` requires.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed as usual. Pieces
    of equal length are assigned in id order. Empty input returns no rows, and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError(
            f"A sequence needs room for at least one token, not {capacity}"
        )
    fields = _PIECE_FIELDS | ({"ids": "array<int>"} if with_ids else {})
    pieces_col = map_texts(
        partial(
            _tokenize_and_split, vocabulary=vocabulary, end_id=end_id, capacity=capacity
        ),
        f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>>",
    )
    pieces = materialize(
        as_documents(docs)
        .select("doc_id", pieces_col.alias("pieces"))
        .select("doc_id", F.inline("pieces"))
    )

    # Safe to collect and broadcast: the histogram and slot table are bounded by the capacity, not the corpus size.
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = docs.sparkSession.createDataFrame(_slots(length_counts, capacity))
    ranked = add_row_numbers(
        pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank"
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return assigned.selectExpr(
        "doc_id",
        *_PIECE_FIELDS,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and their ``offsets``.

    Expects the output of ``pack_documents`` called with ``with_ids=True``.
    """
    df = select_typed_columns(
        pieces, sequence_id="bigint", offset="bigint", doc_id="bigint", ids="array<int>"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack ``length_counts[length]`` pieces of each length, yielding each pattern of lengths and its repeat count.

    Each sequence is filled greedily with the longest pieces that fit. If it has more than one piece, the smallest is
    then replaced by the pair of unpacked pieces that best fills the available space, if that reduces padding.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        available = remaining.copy()
        lengths = _fill_greedily(remaining, capacity)
        required = Counter(lengths)
        if len(lengths) > 1 and (
            pair := _find_best_pair(
                remaining, lengths[-1], capacity - sum(lengths[:-1])
            )
        ):
            lengths[-1:] = pair
            required.update(pair)
        # The same pattern repeats as long as all its pieces are available, including the one that was replaced.
        used = Counter(lengths)
        n_repeats = 1 + min(
            int(available[length] - required[length]) // count
            for length, count in used.items()
        )
        remaining = available - n_repeats * np.bincount(lengths, minlength=capacity + 1)
        yield lengths, n_repeats


def _fill_greedily(remaining: np.ndarray, free_space: int) -> list[int]:
    """Repeatedly take the longest piece that fits, updating the ``remaining`` counts in place."""
    lengths = []
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        count = min(int(remaining[length]), free_space // length)
        lengths += [length] * count
        remaining[length] -= count
        free_space -= length * count
    return lengths


def _find_best_pair(
    remaining: np.ndarray, threshold: int, free_space: int
) -> tuple[int, int] | None:
    """Return the two lengths with the largest sum above ``threshold`` that fit in ``free_space``, or ``None``.

    Ties go to the most balanced pair, which saves short pieces for later.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[lengths <= free_space // 2]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if sums.max(initial=0) <= threshold:
        return None
    best = np.flatnonzero(sums == sums.max())[-1]
    return int(longer[best]), int(shorter[best])


def _slots(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan as a table that maps each piece length and rank range to a range of sequences."""
    slots, n_assigned, sequence_id = [], Counter(), 0
    for lengths, n_repeats in best_two_fit(length_counts, capacity):
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append(
                (
                    length,
                    n_assigned[length] + 1,
                    n_assigned[length] + count * n_repeats,
                    sequence_id,
                    count,
                    offset,
                )
            )
            n_assigned[length] += count * n_repeats
            offset += count * length
        sequence_id += n_repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _tokenize_and_split(
    texts: Sequence[bytes], vocabulary: Vocabulary, end_id: int, capacity: int
) -> list[list[dict]]:
    return [
        _pieces(np.append(ids, end_id).astype("<i4"), capacity)
        for ids in vocabulary.encode(texts)
    ]


def _pieces(ids: np.ndarray, capacity: int) -> list[dict]:
    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    return [
        {
            "piece": i,
            "start": start,
            "length": end - start,
            "ids_crc32": crc32(ids[start:end]),
            "ids": ids[start:end],
        }
        for i, (start, end) in enumerate(pairwise(bounds))
    ]

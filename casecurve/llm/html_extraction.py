"""Main text extraction from web pages by diffing each page against its nearest neighbours.

Pages that are adjacent in a site's URL order share a template. Lines that a page has in common with its neighbours,
in the same order, are treated as that template, regardless of language or markup. Boilerplate that varies between
pages, such as reader comments and rotating adverts, is then detected from its position in the markup.

Pages are shuffled once, into equal-sized range partitions by URL, so even a very large host is spread across many
tasks. Each task keeps only a few pages in memory at a time.
"""

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from casecurve.llm.corpus import select_typed_columns
from casecurve.llm.html_lines import Line, page_lines
from casecurve.llm.page_differencing import difference
from casecurve.llm.urls import url_host, url_path
from casecurve.llm.workers import prepare_workers
from casecurve.operators.ranking import add_row_numbers
from casecurve.session import get_shuffle_partitions

NEIGHBOURS_PER_SIDE = 2

_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    | dict.fromkeys(["n_neighbours", "n_shared_lines", "n_marginal_lines"], pa.int32())
)
_ROWS_PER_BATCH = 256


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str | None
    at_home: bool
    lines: list[Line]


def extract_main_text(
    pages: DataFrame, neighbours_per_side: int = NEIGHBOURS_PER_SIDE
) -> DataFrame:
    """Extract the article text from ``pages`` (``page_id``, ``url``, ``html``), with one line per block element.

    Returns one row per input row, including duplicates and rows with a null id: ``page_id``, ``url``, ``text``, the
    number of neighbours used to detect the template (``n_neighbours``), and the number of lines dropped for being
    shared with them (``n_shared_lines``) or for their position in the markup (``n_marginal_lines``).

    Neighbours are the adjacent pages on the same host, ordered by path and then id, so the result does not depend on
    input partitioning. Duplicates of the page are ignored. A page with no neighbours or no valid URL is processed
    using its markup alone. Null and empty pages produce an empty text, and long pages are never truncated. Empty
    input returns no rows, and extra columns are ignored.
    """
    if neighbours_per_side < 1:
        raise ValueError(
            f"A page needs at least one neighbour each way, not {neighbours_per_side}"
        )
    prepare_workers(pages.sparkSession)
    df = select_typed_columns(
        pages, page_id="bigint", url="string", html="string"
    ).withColumn("host", url_host(F.col("url")))
    sort_key = F.concat_ws(
        "\x00", "host", url_path(F.col("url")), F.lpad(F.hex("page_id"), 16, "0"), "url"
    )
    df = df.withColumn("place", F.make_valid_utf8(sort_key))

    n_partitions = get_shuffle_partitions(pages.sparkSession)
    assigned = df.select(
        "*",
        F.inline_outer(
            _assign_range_partitions(
                df.select("place"), n_partitions, neighbours_per_side
            )
        ),
    )
    ordered = assigned.repartitionById(n_partitions, "run").sortWithinPartitions(
        "place", F.xxhash64("html")
    )
    sanitised = ordered.select(
        "page_id",
        "at_home",
        *(F.make_valid_utf8(c).alias(c) for c in ("url", "host", "html")),
    )
    return sanitised.mapInArrow(
        partial(_extract_partition, reach=neighbours_per_side),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _assign_range_partitions(
    sort_keys: DataFrame, n_partitions: int, reach: int
) -> Column:
    """Map each sort key (``place``) to its primary partition and any other that needs the row as a neighbour.

    Each entry holds a partition id (``run``) and whether that is the primary partition (``at_home``). Only the sort
    keys are ranked. Three per partition are collected to the driver: its first key, and the two that bound the
    overlap of ``reach`` rows on either side of the boundary.
    """
    size = max(-(-sort_keys.count() // n_partitions), 2 * reach + 1)
    ranked = add_row_numbers(
        sort_keys.withColumn("all", F.lit(0)), ["all"], ["place"], "rank"
    )
    is_boundary_key = F.pmod(F.col("rank") - 1, F.lit(size)).isin(
        0, reach - 1, size - reach
    )
    key_by_rank = {
        rank - 1: key
        for key, rank in ranked.where(is_boundary_key).select("place", "rank").collect()
    }
    splits = sorted(rank for rank in key_by_rank if rank and rank % size == 0)
    start_keys = [key_by_rank[split] for split in splits]
    overlap_starts, overlap_ends = (
        [key_by_rank.get(split + step) for split in splits]
        for step in (-reach, reach - 1)
    )

    def find_partitions(key: str) -> list[tuple[int, bool]]:
        first = primary = bisect_right(start_keys, key)
        while first and key <= (overlap_ends[first - 1] or key):
            first -= 1
        return [
            (partition, partition == primary)
            for partition in range(first, bisect_right(overlap_starts, key) + 1)
        ]

    def assign_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(find_partitions, batch.to_pylist()),
            pa.list_(pa.struct({"run": pa.int32(), "at_home": pa.bool_()})),
        )

    return F.arrow_udf(assign_batch, "array<struct<run: int, at_home: boolean>>")(
        "place"
    )


def _extract_partition(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    pages = (_Page(lines=page_lines(row.pop("html") or ""), **row) for row in rows)
    results = (
        (page.page_id, page.url, *difference(page.lines, neighbours))
        for page, neighbours in _with_neighbours(pages, reach)
    )
    while batch := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch, strict=True))), schema=_RESULT_SCHEMA
        )


def _with_neighbours(
    pages: Iterable[_Page], reach: int
) -> Iterator[tuple[_Page, list[list[Line]]]]:
    """Yield each page owned by this partition, with the lines of same-host pages up to ``reach`` positions away."""
    window = deque(repeat(None, 2 * reach), maxlen=2 * reach + 1)
    for next_page in chain(pages, repeat(None, reach)):
        window.append(next_page)
        if (page := window[reach]) and page.at_home:
            others = (other for other in window if other and other is not page)
            yield page, [
                other.lines for other in others if page.host and other.host == page.host
            ]

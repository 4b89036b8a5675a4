"""Substring and fuzzy string matching implemented as equi-joins.

Comparing every string with every pattern in the same state is quadratic in the size of the state. Both
joins instead derive blocking keys that any two matching strings must share, and join on those. Neither
produces false negatives.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecurve.operators.joins import Lookup, join_hot_keys
from casecurve.scratch import materialize

MAX_EDITS = 2
_NUM_CHUNKS = 8

# Buckets with more strings than this on both sides are split again. In the rest, pair count is linear in bucket size.
HOT_BUCKET_THRESHOLD = 16


def join_on_substring(
    texts: DataFrame,
    text: Column,
    fragments: DataFrame,
    fragment_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join rows with equal ``keys`` where ``text`` contains the value of ``fragment_col``, once per occurrence.

    Each text is exploded into all substrings whose length matches that of a fragment with the same key.
    """
    lengths = fragments.groupBy(*keys).agg(
        F.collect_set(F.length(fragment_col)).alias("_lengths")
    )
    last_start = F.length("_text") - F.col("_length") + 1
    substrings = (
        join_hot_keys(texts.withColumn("_text", text), lengths, keys)
        .withColumn("_length", F.explode("_lengths"))
        .filter(last_start >= 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            *texts.columns, F.substr("_text", "_start", "_length").alias(fragment_col)
        )
    )
    return substrings.join(fragments, [*keys, fragment_col])


def join_within_two_edits(
    names: DataFrame,
    name_col: str,
    candidates: DataFrame,
    candidate_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return distinct (``keys``, ``name_col``, ``candidate_col``) rows with a Levenshtein ``distance`` of at most two.

    Each candidate is split into eight chunks. Two edits affect at most two chunks, so the other six also appear in
    the name, shifted by at most one position per edit. Hashing the candidate with each pair of chunks omitted,
    and the name likewise under each possible shift, gives a fixed number of blocking keys per string of any
    length. Only strings that share about three quarters of their characters are compared.
    """
    pairs = generate_candidate_pairs(names, name_col, candidates, candidate_col, keys)
    return (
        pairs.withColumn("distance", F.levenshtein(name_col, candidate_col, MAX_EDITS))
        .filter("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    names: DataFrame,
    name_col: str,
    candidates: DataFrame,
    candidate_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return the pairs for ``join_within_two_edits`` to compare. The result may contain duplicates.

    Strings with a long common prefix or suffix create hot buckets. Strings in a bucket differ only in its omitted
    chunks, so hot buckets are re-bucketed on those chunks alone until none remain.
    """
    sides = (
        df.select(
            *keys, F.col(text_col).alias("_text"), F.lit(is_name).alias("_is_name")
        )
        for df, text_col, is_name in (
            (names, name_col, True),
            (candidates, candidate_col, False),
        )
    )
    texts = reduce(DataFrame.union, sides).dropna()
    pending = texts.withColumns({"_bucket": F.xxhash64(*keys), "_open": F.col("_text")})
    pairs = []
    while pending is not None:
        bucketed = _bucket_by_chunks(materialize(pending.distinct()))
        hot_buckets = Lookup.store(_find_hot_buckets(bucketed))
        non_skewed = hot_buckets.join(
            bucketed, ["_bucket"], "anti", spread_by=["_text"]
        )
        probes, index = (
            non_skewed.filter(F.col("_is_name") == is_name).select(
                *keys, "_bucket", F.col("_text").alias(text_col)
            )
            for text_col, is_name in ((name_col, True), (candidate_col, False))
        )
        # Force a sort-merge join: Spark's size estimates ignore the explode on both sides and could pick a broadcast.
        pairs.append(
            probes.join(index.hint("merge"), [*keys, "_bucket"]).select(
                *keys, name_col, candidate_col
            )
        )
        pending = (
            _trim_common_affixes(
                hot_buckets.join(bucketed, ["_bucket"], "inner", spread_by=["_text"])
            )
            if hot_buckets.count
            else None
        )
    return reduce(DataFrame.union, pairs)


def _bucket_by_chunks(texts: DataFrame) -> DataFrame:
    """Explode to one row per string, pair of omitted ``_open`` chunks, and possible length change of those chunks.

    The other six chunks are hashed into ``_bucket``, and the two omitted chunks become the new ``_open`` value.
    """

    def build_deltas(*deltas: tuple[int, int]) -> Column:
        return F.array(
            *(
                F.struct(F.lit(a).alias("_growth_a"), F.lit(b).alias("_growth_b"))
                for a, b in deltas
            )
        )

    chunk_a = F.col("_chunk_a")
    chunk_b = F.col("_chunk_b")
    middle_shift = F.col("_growth_a")
    tail_shift = F.col("_growth_a") + F.col("_growth_b")
    original_length = F.length("_open") - tail_shift
    bounds = [
        (0, 0),
        (chunk_a, 0),
        (chunk_a + 1, middle_shift),
        (chunk_b, middle_shift),
        (chunk_b + 1, tail_shift),
    ]
    offsets = [
        F.floor(original_length * chunk / _NUM_CHUNKS).cast("int") + shift
        for chunk, shift in bounds
    ]
    spans = pairwise([*offsets, F.length("_open")])
    head, omitted_a, middle, omitted_b, tail = (
        F.substr("_open", start + 1, end - start) for start, end in spans
    )
    length_deltas = F.when(
        F.col("_is_name"), build_deltas(*product((-1, 0, 1), repeat=MAX_EDITS))
    ).otherwise(build_deltas((0, 0)))
    bucket = F.xxhash64(
        "_bucket", original_length, chunk_a, chunk_b, head, middle, tail
    )
    return (
        texts.select("*", F.inline(length_deltas))
        .withColumn("_chunk_b", F.explode(F.sequence(F.lit(1), F.lit(_NUM_CHUNKS - 1))))
        .withColumn("_chunk_a", F.explode(F.sequence(F.lit(0), chunk_b - 1)))
        .withColumns({"_bucket": bucket, "_open": F.concat(omitted_a, omitted_b)})
        .select(*texts.columns)
    )


def _find_hot_buckets(bucketed: DataFrame) -> DataFrame:
    """Return the buckets to split, with the common prefix and suffix lengths of their ``_open`` values.

    Buckets where no candidate's ``_open`` is longer than ``MAX_EDITS`` are skipped, as a split would prune no pairs.
    """
    is_name = F.col("_is_name")
    open_text = F.col("_open")
    reversed_text = F.reverse("_open")
    is_hot = (
        (F.count_if(is_name) > HOT_BUCKET_THRESHOLD * 3**MAX_EDITS)
        & (F.count_if(~is_name) > HOT_BUCKET_THRESHOLD)
        & (F.max(F.when(~is_name, F.length("_open"))) > MAX_EDITS)
    )
    hot_buckets = Lookup.store(
        bucketed.groupBy("_bucket")
        .agg(is_hot.alias("crowded"))
        .filter("crowded")
        .drop("crowded")
    )
    hot_rows = (
        hot_buckets.join(bucketed, ["_bucket"], "semi", spread_by=["_text"])
        if hot_buckets.count
        else bucketed.limit(0)
    )
    affix_lengths = (
        _common_prefix_length(open_text).alias("_head"),
        _common_prefix_length(reversed_text).alias("_tail"),
    )
    return hot_rows.groupBy("_bucket").agg(*affix_lengths)


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's longest common prefix length, found by comparing its min and max strings."""
    matches = F.zip_with(
        F.split(F.min(text), ""),
        F.split(F.max(text), ""),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _trim_common_affixes(hot_rows: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``_open``. This preserves edit distances within the bucket."""
    trimmed = F.substr(
        "_open", F.col("_head") + 1, F.length("_open") - F.col("_head") - F.col("_tail")
    )
    return hot_rows.withColumn("_open", trimmed).drop("_head", "_tail")

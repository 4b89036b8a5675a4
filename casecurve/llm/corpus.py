"""Shared helpers for normalizing a document table and filtering it by an operator's results.

Every operator projects the columns it needs before adding its own, so extra input columns never cause name
collisions. Null text is treated as empty. Documents are keyed by ``doc_id`` and a hash of the text, so rows with a
null or duplicate ID are still evaluated on their own text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecurve.operators.joins import Lookup
from casecurve.scratch import materialize_with_metrics

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_typed_columns(rows: DataFrame, **types: str) -> DataFrame:
    """Select the named columns cast to the given types, plus the full input row as the struct ``row``.

    If a column name is duplicated, the first occurrence is used. Spark prunes the other columns unless ``row`` is used.
    """
    missing = [name for name in types if name not in rows.columns]
    if missing:
        raise ValueError(
            f"The table lacks {', '.join(missing)}; it has {', '.join(rows.columns)}"
        )
    positional_df = rows.toDF(
        *(f"column_{position}" for position in range(len(rows.columns)))
    )
    typed_columns = (
        F.col(f"column_{rows.columns.index(name)}").cast(data_type).alias(name)
        for name, data_type in types.items()
    )
    return positional_df.select(*typed_columns, F.struct("*").alias("row"))


def as_documents(docs: DataFrame) -> DataFrame:
    """Normalize ``docs`` to ``doc_id``, ``text`` (never null), ``text_hash`` and the original ``row``."""
    df = select_typed_columns(docs, doc_id="bigint", text="string").fillna({"text": ""})
    return df.withColumn("text_hash", F.xxhash64("text"))


def restore_original_rows(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Convert ``df``, a subset of ``as_documents(docs)``, back to the schema of ``docs``."""
    return df.select("row.*").toDF(*docs.columns)


def select_representatives(
    members: DataFrame, group_col: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to materialized ``members``, which must have the ``DOCUMENT_KEY``.

    Each group keeps the document that sorts first by ``order_by``, then by ``doc_id`` with nulls last. The
    representative is found with an aggregation, so each task emits one row per group regardless of group size.
    """
    sort_key = F.struct(*order_by, F.col("doc_id").isNull(), *DOCUMENT_KEY)
    representatives = members.groupBy(group_col).agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    joined = Lookup.store(representatives.filter("group_size > 1")).join(
        members, [group_col], spread_by=DOCUMENT_KEY
    )
    representative = F.coalesce("winner", sort_key)
    return joined.select(
        *members.columns,
        representative["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (representative == sort_key).alias("kept"),
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the deduplicated ``docs`` marked as kept in ``keep_flags`` (``DOCUMENT_KEY`` and ``kept``, one per row).

    Joins against the kept or the dropped keys, whichever set is smaller, so texts are shuffled only if both are too
    large to broadcast. If duplicates differ in other columns, an arbitrary one is kept.
    """
    keep_counts = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.count_if("kept").alias("times_kept")
    )
    kept_once = F.col("times_kept") == 1
    is_duplicate = F.col("times_kept") > 1
    keep_counts, (n_once, n_other, n_duplicated) = materialize_with_metrics(
        keep_counts, *map(F.count_if, (kept_once, ~kept_once, is_duplicate))
    )

    def filter_by_keys(condition: Column, how: str) -> DataFrame:
        return Lookup.measure(keep_counts.filter(condition).drop("times_kept")).join(
            as_documents(docs), DOCUMENT_KEY, how
        )

    kept_docs = (
        filter_by_keys(kept_once, "semi")
        if n_once < n_other
        else filter_by_keys(~kept_once, "anti")
    )
    if n_duplicated:
        kept_docs = kept_docs.unionByName(
            filter_by_keys(is_duplicate, "semi").dropDuplicates(list(DOCUMENT_KEY))
        )
    return restore_original_rows(kept_docs, docs)

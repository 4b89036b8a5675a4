"""Positive-unlabelled (PU) learning for text classifiers.

Spark draws bounded samples of positive and unlabelled texts, counts their terms, and selects the terms whose
frequencies discriminate between the two. Only those term counts and a few dense features per text are collected to
the driver for fitting. The model is a few kilobytes and scores a corpus without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecurve.llm.corpus import as_documents, select_typed_columns
from casecurve.llm.pu_risk import Features, fit_weights
from casecurve.llm.words import WordBatch, combine_hashes
from casecurve.llm.workers import map_texts
from casecurve.operators.joins import Lookup
from casecurve.scratch import materialize_with_count, materialize_with_metrics

# Feature selection thresholds: a term's frequency ratio between positives and other texts, and its G-test statistic.
MIN_FREQUENCY_RATIO = 1.5
MIN_EVIDENCE = 16.0

# Minimum document frequency, so that a term is never selected because of a single text.
MIN_TEXTS = 3

_FILTER_BITS = 20


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings: whole words, word prefixes of ``stem_bytes`` bytes, and optional ``measures``.

    ``measures`` returns a row of dense features for each text. Feature selection keeps terms that are overrepresented
    in positives, or underrepresented if ``by_absence`` is set. Term counts are capped at ``max_count`` per text.
    """

    stem_bytes: tuple[int, ...] = ()
    measures: Callable[[Sequence[bytes], WordBatch], np.ndarray] | None = None
    by_absence: bool = False
    max_count: int = 1

    def terms(self, words: WordBatch) -> np.ndarray:
        """Return 32-bit term hashes, with one row per term type and one column per word."""
        hashes_by_type = [words.hashes(), *map(words.beginnings, self.stem_bytes)]
        hashes = np.stack(
            [
                combine_hashes(values, np.uint64(i))
                for i, values in enumerate(hashes_by_type)
            ]
        )
        return (hashes >> np.uint64(32)).view(np.int64)

    def dense(self, texts: Sequence[bytes], words: WordBatch) -> np.ndarray:
        """Return the dense feature matrix from ``measures``, or a matrix with no columns if it is not set."""
        return (
            self.measures(texts, words) if self.measures else np.empty((len(texts), 0))
        ).astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: sample and vocabulary size limits, the L1 ``penalty``, and the class ``prior`` if known.

    Indistinguishable samples would imply that all text is positive, so an estimated prior is capped at
    ``max_prior``. ``miss_cost`` is the cost of a false negative relative to a false positive.
    """

    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    max_terms: int = 8_192
    penalty: float = 1e-4
    prior: float | None = None
    max_prior: float = 1.0
    miss_cost: float = 1.0

    def __post_init__(self) -> None:
        if self.penalty <= 0 or self.miss_cost <= 0:
            raise ValueError("The penalty and the cost of a miss must be above 0")
        if (
            not (self.prior is None or 0 < self.prior < 1)
            or not 0 < self.max_prior <= 1
        ):
            raise ValueError("A prior and its bound must lie between 0 and 1")


@dataclass(frozen=True)
class FeatureMap:
    """Vectorises texts using a feature config (``reading``) and a sorted vocabulary of selected ``terms``."""

    reading: FeatureConfig
    terms: np.ndarray

    def __call__(self, texts: Sequence[bytes]) -> Features:
        words = WordBatch(texts)
        hashes = self.reading.terms(words)
        type_idx, word_idx = np.nonzero(
            self._may_be_kept[hashes >> (32 - _FILTER_BITS)]
        )
        term_idx = np.searchsorted(self.terms[:-1], hashes[type_idx, word_idx])
        in_vocab = self.terms[term_idx] == hashes[type_idx, word_idx]
        entries, counts = np.unique(
            words.text_of[word_idx[in_vocab]] << 32 | term_idx[in_vocab],
            return_counts=True,
        )
        dense = self.reading.dense(texts, words)
        counts = np.minimum(counts, self.reading.max_count)
        return Features(
            dense, len(self.terms), entries >> 32, entries & 0xFFFFFFFF, counts
        )

    @cached_property
    def _may_be_kept(self) -> np.ndarray:
        return (
            np.bincount(self.terms >> (32 - _FILTER_BITS), minlength=2**_FILTER_BITS)
            > 0
        )


@dataclass(frozen=True)
class Classifier:
    """A picklable fitted model, with the class ``prior`` (fraction of positives in unlabelled text) used to fit it."""

    feature_map: FeatureMap
    weights: np.ndarray
    prior: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Score each full UTF-8 text from 0 to 1, where higher means more likely to be positive."""
        return self.feature_map(texts).scores(self.weights)

    def classify(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return ``as_documents(docs)`` with ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0)."""
        scored = as_documents(docs).withColumn(
            "score", map_texts(self.scores, "double")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_classifier(
    docs: DataFrame,
    positives: DataFrame,
    reading: FeatureConfig,
    config: TrainingConfig,
) -> Classifier:
    """Train a classifier with the ``docs`` listed by ``doc_id`` in ``positives`` as positive, and all as unlabelled.

    Ids are used only for hash-based sampling, so the result does not depend on row order or partitioning. Rows with
    a null id are not sampled, and rows with the same id are deduplicated. If there are no positive examples, the
    model scores every text 0.
    """
    sample, n_positive = materialize_with_count(
        _build_training_sample(docs, positives, config), "positive"
    )
    terms = (
        _select_discriminative_terms(sample, reading, config.max_terms)
        if n_positive
        else []
    )
    feature_map = FeatureMap(reading, np.array(sorted(terms), np.int64))
    if not n_positive:
        return Classifier(
            feature_map,
            np.append(-np.inf, np.zeros(feature_map([b""]).dense.shape[1])),
            0.0,
        )

    schema = "struct<dense: array<float>, terms: array<int>, values: array<bigint>>"
    with_features = sample.withColumn(
        "features",
        map_texts(lambda texts: _features_to_rows(feature_map(texts)), schema),
    )
    table = (
        with_features.select("doc_id", "positive", "unlabelled", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    weights, prior = fit_weights(
        _features_from_rows(table, len(terms)),
        table["positive"].to_numpy(),
        table["unlabelled"].to_numpy(),
        penalty=config.penalty,
        prior=config.prior,
        max_prior=config.max_prior,
        miss_cost=config.miss_cost,
    )
    return Classifier(feature_map, weights, prior)


def _build_training_sample(
    docs: DataFrame, positives: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``positive`` and ``unlabelled`` texts. The latter come from the whole corpus, so a text can be both."""
    ids = as_documents(docs).select("doc_id").dropna()
    positive_ids = Lookup.store(
        select_typed_columns(positives, doc_id="bigint").select("doc_id").distinct()
    )
    sampled = _sample_ids(
        positive_ids.join(ids, ["doc_id"], "semi"), config.max_positives
    ).withColumn("positive", F.lit(True))
    sampled = sampled.union(
        _sample_ids(ids, config.max_unlabelled, seed=1).withColumn(
            "positive", F.lit(False)
        )
    )
    labels = sampled.groupBy("doc_id").agg(
        F.max("positive").alias("positive"), (~F.min("positive")).alias("unlabelled")
    )
    texts = as_documents(docs).join(F.broadcast(labels), "doc_id")
    return texts.groupBy("doc_id", "positive", "unlabelled").agg(
        F.max("text").alias("text")
    )


def _sample_ids(ids: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return the ``size`` distinct ids with the lowest hashes, pre-filtering so tasks emit only likely candidates."""
    ids, n_ids = materialize_with_count(ids.distinct())
    uniform_hash = F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5
    return (
        ids.filter(uniform_hash * n_ids <= 2 * size + 100)
        .orderBy(uniform_hash, "doc_id")
        .limit(size)
    )


def _select_discriminative_terms(
    sample: DataFrame, reading: FeatureConfig, limit: int
) -> list[int]:
    """Select up to ``limit`` terms that best separate positives from other texts, by descending G-test statistic.

    Frequencies are relative to total term occurrences rather than the number of texts; otherwise a few long positive
    examples would make every rare word look discriminative.
    """
    terms = map_texts(
        partial(_count_terms, reading=reading),
        "struct<term: array<bigint>, times: array<bigint>>",
    )
    occurrences = sample.withColumn("terms", terms).select("positive", "terms.*")
    counts = (
        occurrences.select("positive", F.inline(F.arrays_zip("term", "times")))
        .groupBy("term")
        .agg(
            F.expr("sum(if(positive, times, 0))").alias("examples"),
            F.expr("sum(if(positive, 0, times))").alias("others"),
            F.count("*").alias("texts"),
        )
        .filter(F.col("texts") >= MIN_TEXTS)
    )
    pos_count = F.col("examples")
    other_count = F.col("others")
    counts, (pos_total, other_total) = materialize_with_metrics(
        counts, F.sum(pos_count), F.sum(other_count)
    )
    if not pos_total or not other_total:
        return []
    pos_freq = pos_count / pos_total
    other_freq = other_count / other_total
    pooled_freq = (pos_count + other_count) / (pos_total + other_total)
    g_statistic = 2 * (
        pos_count * F.zeroifnull(F.log(pos_freq / pooled_freq))
        + other_count * F.zeroifnull(F.log(other_freq / pooled_freq))
    )
    higher, lower = (
        (other_freq, pos_freq) if reading.by_absence else (pos_freq, other_freq)
    )
    discriminative = counts.filter(
        (higher >= MIN_FREQUENCY_RATIO * lower) & (g_statistic >= MIN_EVIDENCE)
    )
    return [
        row.term
        for row in discriminative.orderBy(g_statistic.desc(), "term")
        .limit(limit)
        .collect()
    ]


def _count_terms(
    texts: Sequence[bytes], reading: FeatureConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct terms and their counts, capped at ``max_count``."""
    words = WordBatch(texts)
    entries, counts = np.unique(
        words.text_of << 32 | reading.terms(words), return_counts=True
    )
    splits = np.searchsorted(entries >> 32, np.arange(1, len(texts)))
    terms = entries & 0xFFFFFFFF
    counts = np.minimum(counts, reading.max_count)
    return list(zip(np.split(terms, splits), np.split(counts, splits), strict=True))


def _features_to_rows(features: Features) -> list[tuple]:
    splits = np.searchsorted(features.texts, np.arange(1, len(features.dense)))
    terms = np.split(features.terms.astype(np.int32), splits)
    values = np.split(features.values, splits)
    return list(zip(features.dense, terms, values, strict=True))


def _features_from_rows(table: pa.Table, n_terms: int) -> Features:
    dense, terms, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("dense", "terms", "values")
    )
    text_idx = pc.list_parent_indices(table["terms"]).to_numpy()
    return Features(
        dense.reshape(len(table), len(dense) // len(table)),
        n_terms,
        text_idx,
        terms.astype(np.int64),
        values,
    )

"""Score document quality by similarity to trusted documents.

Most web text may be good, so treating all of it as the negative class would teach a classifier to reject good text.
Positive-unlabelled learning estimates the fraction that is good, and learns only what distinguishes the rest.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from casecurve.llm.corpus import restore_original_rows
from casecurve.llm.pu_learning import (
    Classifier,
    FeatureConfig,
    TrainingConfig,
    train_classifier,
)
from casecurve.llm.words import WordBatch, combine_hashes

QUALITY_THRESHOLD = 0.3
QUALITY_TRAINING_CONFIG = TrainingConfig(penalty=3e-4)

# Byte classes whose frequencies are used as features: uppercase, lowercase, digits, sentence terminators, other
# punctuation, symbols, spaces and tabs, newlines, and non-ASCII bytes.
_BYTE_GROUPS = (
    bytes(range(ord("A"), ord("Z") + 1)),
    bytes(range(ord("a"), ord("z") + 1)),
    b"0123456789",
    b".?",
    b",;:'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
    bytes(range(0x80, 0x100)),
)
_BYTE_GROUP_MEMBERSHIP = np.array(
    [[byte in group for group in _BYTE_GROUPS] for byte in range(256)], np.float64
)

# Each statistic is thermometer-encoded against these thresholds, so the model can penalise both high and low values.
_SHARE_THRESHOLDS = np.array(
    [
        0.002,
        0.005,
        0.01,
        0.02,
        0.04,
        0.07,
        0.1,
        0.15,
        0.2,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
    ]
)
_LENGTH_THRESHOLDS = np.array(
    [1, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 30, 50, 100, 300, 1000]
)


def train_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    config: TrainingConfig = QUALITY_TRAINING_CONFIG,
) -> Classifier:
    """Train a quality classifier on ``docs`` (``doc_id``, ``text``), with the ids in ``trusted_df`` as positives."""
    return train_classifier(
        docs, trusted_df, FeatureConfig(measures=text_measures, by_absence=True), config
    )


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least ``threshold``).

    Returns one row per input row, including duplicates and rows with a null id. The score depends on the full text,
    without truncation, and on no other column. Null and empty texts are scored as a text whose features are all
    zero. Empty input returns no rows.
    """
    return model.classify(docs, threshold).select("doc_id", "score", "predicted")


def drop_low_quality(
    docs: DataFrame, model: Classifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` predicts to be good, preserving all columns."""
    return restore_original_rows(
        model.classify(docs, threshold).filter("predicted = 1"), docs
    )


def text_measures(texts: Sequence[bytes], words: WordBatch) -> np.ndarray:
    """Return thermometer-encoded features for each text: byte class ratios, repetition ratios and length statistics."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    lines_by_text = [text.split(b"\n") for text in texts]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of, values, len(texts)) / n_words

    hashes = words.hashes()
    prev_hashes = np.where(
        np.diff(words.text_of, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )
    ratios = [
        *(byte_counts @ _BYTE_GROUP_MEMBERSHIP).T / n_bytes,
        average_over_words(words.lengths <= 3),
        average_over_words(hashes == prev_hashes),
        _count_repeats(words, combine_hashes(hashes)) / n_words,
        _count_repeats(words, combine_hashes(prev_hashes, hashes)) / n_words,
        np.array([1 - len(set(lines)) / len(lines) for lines in lines_by_text]),
    ]
    lengths = [
        average_over_words(words.lengths),
        words.counts,
        words.counts / [len(lines) for lines in lines_by_text],
    ]
    ratio_features = [ratio[:, None] >= _SHARE_THRESHOLDS for ratio in ratios]
    return np.hstack(
        ratio_features + [length[:, None] >= _LENGTH_THRESHOLDS for length in lengths]
    )


def _count_repeats(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Count, for each text, the word ``hashes`` that duplicate an earlier one in the same text."""
    packed_keys = np.sort(
        words.text_of << 32 | (hashes >> np.uint64(32)).view(np.int64)
    )
    return np.bincount(
        packed_keys[np.diff(packed_keys, prepend=-1) == 0] >> 32,
        minlength=len(words.counts),
    )

"""Detect toxic documents using only moderator-confirmed positive examples.

The rest of the corpus is unlabelled and contains some toxic text. Non-negative positive-unlabelled (nnPU) learning
accounts for this, whereas a standard classifier would learn to treat unreported toxic text as negative.
"""

from pyspark.sql import DataFrame

from casecurve.llm.corpus import restore_original_rows
from casecurve.llm.pu_learning import (
    Classifier,
    FeatureConfig,
    TrainingConfig,
    train_classifier,
)

TOXICITY_THRESHOLD = 0.5

# Few positives yield a low class prior, so false negatives are weighted up to preserve recall on rarer kinds of abuse.
# Keeping (1 + miss_cost) * max_prior below 1 ensures that, even with uninformative positives, the loss never favours
# flagging text that is no more similar to them than the corpus as a whole.
TOXICITY_TRAINING_CONFIG = TrainingConfig(max_prior=0.25, miss_cost=2.0)

# Prefix stems generalize to unseen word forms. Features only reflect what is present, so surrounding benign text cannot
# dilute a toxic passage. A repeated stem is a stronger signal than a single, possibly incidental, occurrence.
_FEATURE_CONFIG = FeatureConfig(stem_bytes=(4, 6), max_count=4)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    config: TrainingConfig = TOXICITY_TRAINING_CONFIG,
) -> Classifier:
    """Train a classifier on ``docs`` (``doc_id``, ``text``), using the ``doc_id`` values in ``confirmed`` as positives."""
    return train_classifier(docs, confirmed, _FEATURE_CONFIG, config)


def score_toxicity(
    docs: DataFrame, model: Classifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Returns one row per input row, including duplicates and rows with a null ID. The score depends only on the full,
    untruncated text. Null and empty texts score the same as a text with no informative words. Empty input produces
    an empty result.
    """
    return model.classify(docs, threshold).select("doc_id", "score", "predicted")


def drop_toxic(
    docs: DataFrame, model: Classifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return restore_original_rows(
        model.classify(docs, threshold).filter("predicted = 0"), docs
    )

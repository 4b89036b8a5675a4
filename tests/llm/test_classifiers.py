"""Tests for the positive-unlabelled (PU) classifiers, evaluated on held-out texts."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casecurve.llm.pu_learning import TrainingConfig, _build_training_sample
from casecurve.llm.pu_risk import estimate_prior, non_negative_risk
from casecurve.llm.quality import drop_low_quality, score_quality, train_quality
from casecurve.llm.queries import (
    is_held_out,
    quality_scores,
    read_table,
    toxicity_scores,
)
from casecurve.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

# Synthetic placeholders for abusive words.
INSULTS = ["grumbix", "snarkle", "vexworm", "dolthead", "blargh", "fizznit"]


def generate_toxic_text(seed):
    return (
        generate_text(seed, 30)
        + " ".join(Random(seed).sample(INSULTS, 2))
        + " "
        + generate_text(-seed, 30)
    )


def generate_low_quality_text(seed):
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 15)),
    ][seed % 3]


def ids(doc_ids):
    return make_df("doc_id bigint", zip(doc_ids))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """A model trained on a corpus that is 20% toxic, with 25% of the toxic documents labelled."""
    docs_df = make_documents_df(
        (n, generate_text(n) if n % 5 else generate_toxic_text(n)) for n in range(2_000)
    )
    return train_toxicity(docs_df, ids(range(0, 2_000, 20)))


@pytest.fixture(scope="module")
def quality_model(spark):
    """A model trained on a corpus that is 80% high quality, with 12.5% of the high-quality documents labelled."""
    docs_df = make_documents_df(
        (n, generate_text(n) if n % 5 else generate_low_quality_text(n))
        for n in range(2_000)
    )
    return train_quality(docs_df, ids(range(1, 2_000, 10)))


def test_pu_risk_matches_supervised_risk():
    y_true = np.arange(1_000) < 300
    scores = np.random.default_rng(1).random(1_000)
    risk, _ = non_negative_risk(scores, y_true, np.ones(1_000, bool), prior=0.3)
    assert risk == pytest.approx(np.where(y_true, 1 - scores, scores).mean())


def test_miss_cost_weights_only_positives():
    y_true = np.arange(1_000) < 300
    scores = np.random.default_rng(1).random(1_000)
    risk, gradients = non_negative_risk(
        scores, y_true, np.ones(1_000, bool), prior=0.3, miss_cost=2
    )
    assert risk == pytest.approx(np.where(y_true, 2 * (1 - scores), scores).mean())
    assert gradients == pytest.approx(np.where(y_true, -2, 1) / 1_000)


def test_risk_stays_non_negative_when_overfitting():
    is_labelled = np.arange(100) < 10
    risk, gradients = non_negative_risk(
        is_labelled.astype(float), is_labelled, ~is_labelled, prior=0.3
    )
    assert risk == 0
    assert (gradients[is_labelled] > 0).all() and (gradients[~is_labelled] < 0).all()


@pytest.mark.parametrize("prior", [0.05, 0.5, 0.9])
def test_prior_estimate_is_accurate_and_conservative(prior):
    rng = np.random.default_rng(2)
    unlabelled_scores = rng.normal(np.where(rng.random(20_000) < prior, 4, 0))
    assert (
        0.85 * prior
        < estimate_prior(rng.normal(4, size=3_000), unlabelled_scores)
        < 1.01 * prior
    )


def test_detects_toxicity_when_most_positives_are_unlabelled(toxicity_model):
    held_out_rows = [
        (n, generate_text(n) if n % 2 else generate_toxic_text(n))
        for n in range(5_000, 5_400)
    ]
    scores_df = score_toxicity(make_documents_df(held_out_rows), toxicity_model)
    assert toxicity_model.prior == pytest.approx(0.2, abs=0.05)
    assert "Exchange" not in get_physical_plan(scores_df)
    assert_rows_equal(
        scores_df.drop("score"), [(n, 1 - n % 2) for n, _ in held_out_rows]
    )


@pytest.mark.parametrize("n_insulting", [0, 12])
def test_noisy_labels_do_not_cause_false_positives(n_insulting):
    clean_rows = [(n, generate_text(n)) for n in range(n_insulting, 300)]
    docs_df = make_documents_df(
        [
            *((n, generate_text(n) + " grumbix" * 3) for n in range(n_insulting)),
            *clean_rows,
        ]
    )
    assert_rows_equal(
        drop_toxic(docs_df, train_toxicity(docs_df, ids(range(30)))), clean_rows
    )


def test_generalises_from_few_positives_when_insults_share_a_stem():
    def generate_inflected_text(seed):
        return generate_text(seed) + "".join(
            f" grumbix{seed}{suffix}" for suffix in "abcd"
        )

    docs_df = make_documents_df(
        (n, generate_text(n) if n % 10 else generate_inflected_text(n))
        for n in range(200)
    )
    held_out_rows = [
        (n, generate_text(n) if n % 2 else generate_inflected_text(n))
        for n in range(5_000, 5_040)
    ]
    assert_rows_equal(
        drop_toxic(
            make_documents_df(held_out_rows),
            train_toxicity(docs_df, ids(range(0, 200, 40))),
        ),
        held_out_rows[1::2],
    )


def test_detects_toxic_passage_at_end_of_long_text(toxicity_model):
    scores_df = score_toxicity(
        make_documents_df(
            [(1, LONG_TEXT), (2, LONG_TEXT + generate_toxic_text(1)), (3, None)]
        ),
        toxicity_model,
    )
    assert_rows_equal(scores_df.drop("score"), [(1, 0), (2, 1), (3, 0)])


def test_keeps_high_quality_text_when_most_positives_are_unlabelled(quality_model):
    held_out_rows = [
        (n, generate_text(n) if n % 2 else generate_low_quality_text(n))
        for n in range(5_000, 5_400)
    ]
    assert quality_model.prior == pytest.approx(0.8, abs=0.08)
    assert_rows_equal(
        drop_low_quality(make_documents_df(held_out_rows), quality_model),
        held_out_rows[1::2],
    )


@pytest.mark.parametrize(
    ("score", "fixture"),
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_edge_case_rows_are_scored_independently(request, score, fixture):
    model = request.getfixturevalue(fixture)
    expected = [
        (doc_id, float(model.scores([(text or "").encode()])[0]))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert all(0 <= value <= 1 for _, value in expected)
    assert_rows_equal(
        score(with_clashing_columns(make_documents_df(EDGE_CASE_ROWS)), model).drop(
            "predicted"
        ),
        expected,
    )
    assert score(make_documents_df([]), model).collect() == []


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize(
    ("rows", "examples"), [([], [1]), (EDGE_CASE_ROWS, [None, 99])]
)
def test_scores_are_zero_without_labelled_positives(train, rows, examples):
    assert train(make_documents_df(rows), ids(examples)).scores(
        [b"", b"any text"]
    ).tolist() == [0, 0]


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize(
    ("rows", "examples"), [([(1, None)], [1]), (EDGE_CASE_ROWS, [1, 5, 5, 7, None])]
)
def test_training_on_edge_case_rows_gives_valid_scores(train, rows, examples):
    model = train(
        with_clashing_columns(make_documents_df(rows)),
        with_clashing_columns(ids(examples)),
    )
    assert all(0 <= score <= 1 for score in model.scores([b"", b"any text"]))


def test_training_sample_is_capped_and_independent_of_partitioning():
    docs_df = make_documents_df((n, "text") for n in range(900))
    config = TrainingConfig(max_positives=20, max_unlabelled=50)
    sample_df = _build_training_sample(docs_df, ids(range(0, 2_000, 2)), config)
    assert_rows_equal(
        sample_df.agg(F.count_if("positive"), F.count_if("unlabelled")), [(20, 50)]
    )
    assert_rows_equal(
        _build_training_sample(docs_df.repartition(5), ids(range(0, 2_000, 2)), config),
        sample_df,
    )


@pytest.mark.parametrize(
    ("query", "label", "bound"),
    [(toxicity_scores, "toxic", 0.95), (quality_scores, "quality", 0.98)],
)
def test_balanced_accuracy_on_held_out_documents(
    spark, data_folder, query, label, bound
):
    location = str(data_folder / "sf0.1")
    held_out_df = (
        query(spark, location)
        .filter("held_out")
        .join(read_table(spark, location, "labels"), "doc_id")
    )
    recalls = (
        held_out_df.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2
    assert sum(recall for _, recall in recalls) / 2 >= bound


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    read_table(spark, sample.location, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, sample.location, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample.location)
    )

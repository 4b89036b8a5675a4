"""Test pipeline stages individually and end to end, on a corpus with a known case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_classifiers import generate_toxic_text
from tests.llm.test_packing import assert_packed
from tests.support import assert_rows_equal, make_df

CLEAN_DOCS = [(n, generate_text(n, 3_000 if n == 1 else 60)) for n in range(1, 400)]
TOXIC_DOCS = [(n, generate_toxic_text(n)) for n in range(1_000, 1_100)]
EXACT_DUPLICATE_DOC = (2_000, generate_text(2).replace(" ", "", 3))
NEAR_DUPLICATE_DOC = (2_001, generate_text(1, 3_000) + " more")
CONTAMINATED_DOC = (2_002, generate_text(2_002) + generate_text(3_000, 20))


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(
            [
                *CLEAN_DOCS,
                *TOXIC_DOCS,
                EXACT_DUPLICATE_DOC,
                NEAR_DUPLICATE_DOC,
                CONTAMINATED_DOC,
            ]
        ),
        "labels": make_df(
            "doc_id bigint, toxic int",
            [*((n, 1) for n, _ in TOXIC_DOCS[::2]), (1, 0), (2, None), (None, 1)],
        ),
        "benchmark": make_df(
            "item_id bigint, text string",
            [(1, generate_text(3_000, 20)), (2, generate_text(9_000))],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, location):
    targets_by_stage = [
        TOXIC_DOCS,
        [EXACT_DUPLICATE_DOC],
        [NEAR_DUPLICATE_DOC],
        [CONTAMINATED_DOC],
    ]
    rows = CLEAN_DOCS + [row for targets in targets_by_stage for row in targets]
    for (_, stage), targets in zip(
        corpus_pipeline.STAGES[:-1], targets_by_stage, strict=True
    ):
        filtered_df = stage(spark, make_documents_df(rows), location)
        rows = [row for row in rows if row not in targets]
        assert_rows_equal(filtered_df, rows)


def test_pipeline_packs_exactly_the_clean_documents(spark, location):
    assert_packed(corpus_pipeline.run(spark, location), CLEAN_DOCS, 2048)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("exact_dedup", [0, 1, 5, 6, 9, 11]),
        ("near_dedup", [1, 2, 5, 6, 9, 11]),
        ("decontamination", []),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(
    spark, location, either_join, name, dropped
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(make_documents_df(EDGE_CASE_ROWS)), location
    )
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert_rows_equal(
        filtered_df,
        [
            (*row, *CLASHING_NAMES)
            for index, row in enumerate(EDGE_CASE_ROWS)
            if index not in dropped
        ],
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_table(spark, location, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df([]), location
        ).collect()
        == []
    )

"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output, and the directory with the other tables. All stages
but the last only filter rows and preserve every input column, regardless of its name. Null text is treated as empty,
long texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from casecurve.llm.decontamination import drop_contaminated
from casecurve.llm.exact_dedup import drop_exact_duplicates
from casecurve.llm.queries import pack_for_training, read_table, toxicity_model
from casecurve.llm.simhash import drop_near_duplicates
from casecurve.llm.toxicity import drop_toxic
from casecurve.scratch import new_scratch_path, write_and_read
from casecurve.session import build_session


def toxicity(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labels in ``sf_dir``. Each row is scored on its text alone."""
    return drop_toxic(docs_df, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs_df)


def near_dedup(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs_df)


def decontamination(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% overlap with the benchmark in ``sf_dir``. Each row is checked on its text alone."""
    return drop_contaminated(docs_df, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document, including duplicates, a position in a training sequence."""
    return pack_for_training(docs_df)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each stage's output in shared scratch storage."""
    docs_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = write_and_read(
            stage(spark, docs_df, sf_dir), new_scratch_path(spark, name)
        )
    return docs_df


def main() -> None:
    """Run the pipeline and write the packed output as Parquet."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "input",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

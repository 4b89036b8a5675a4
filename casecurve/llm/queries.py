"""Queries that run the operators with their production settings on the tables in a data directory.

The directory holds ``documents`` (``doc_id``, ``text``), ``benchmark`` (``item_id``, ``text``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``pages`` (``page_id``, ``url``, ``html``), each as ``<table>.parquet``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.llm.decontamination import find_contamination
from casecurve.llm.exact_dedup import find_exact_duplicates
from casecurve.llm.html_extraction import extract_main_text
from casecurve.llm.packing import SEQUENCE_TOKENS, pack_documents
from casecurve.llm.pu_learning import Classifier
from casecurve.llm.quality import score_quality, train_quality
from casecurve.llm.sharding import ShardTable, write_shards
from casecurve.llm.simhash import find_near_duplicates
from casecurve.llm.token_counts import count_tokens
from casecurve.llm.tokenizing import Vocabulary
from casecurve.llm.toxicity import score_toxicity, train_toxicity
from casecurve.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_CACHE_SETTING = "spark.casecurve.tokenCache"
N_SHARDS = 64

# One in this many documents is held out of training for classifier evaluation.
HOLDOUT_MODULUS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("bigint").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return matches.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "recipe", "text_hash"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    leading_cols = ["page_id", "url", "text"]
    return texts.select(
        *leading_cols,
        F.length("text").cast("bigint").alias("n_chars"),
        *texts.drop(*leading_cols).columns,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of every document chunk."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens. Counts are cached at ``spark.casecurve.tokenCache``, if set."""
    cache_path = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_scratch_path(
        spark, "token-cache"
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(COUNTING_TOKENIZER),
        cache_path,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the confirmed toxic cases outside the holdout set."""
    return _with_holdout_flag(
        score_toxicity(
            read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance up to 2)."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the trusted documents outside the holdout set."""
    model = _train_without_holdout(spark, data_dir, train_quality, "quality")
    return _with_holdout_flag(
        score_quality(read_table(spark, data_dir, "documents"), model)
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards in a scratch directory and read them back."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(
        docs, ShardTable.numbered(N_SHARDS), new_scratch_path(spark, "shards")
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the training tokenizer."""
    return pack_documents(
        docs, Vocabulary.load(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT_ID
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the toxicity classifier on the documents and confirmed toxic labels in ``data_dir``."""
    return _train_without_holdout(spark, data_dir, train_toxicity, "toxic")


def is_held_out() -> Column:
    """Return a predicate for whether a ``doc_id`` is in the holdout set."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def _train_without_holdout(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable[[DataFrame, DataFrame], Classifier],
    label_col: str,
) -> Classifier:
    """Train without the holdout set's labels or texts. A label of 0 is treated as unlabelled, not as negative."""
    docs, labels = (
        read_table(spark, data_dir, name).filter(~is_held_out())
        for name in ("documents", "labels")
    )
    return train_fn(docs, labels.filter(F.col(label_col) == 1))


def _with_holdout_flag(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


# Reference implementations of two queries in DuckDB SQL. No job runs these; the tests use them for expected results.

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM worded JOIN sizes ON size <= len(words)
    WHERE NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM runs doc JOIN runs item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY normal ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY normal) AS group_size, doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM normalised
"""

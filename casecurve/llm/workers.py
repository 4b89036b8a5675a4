"""Helpers for shipping this package to executors and running Python functions on size-bounded batches of text."""

from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casecurve.folders import HadoopFolder
from casecurve.scratch import new_scratch_path

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 2**19

# Each task holds several Arrow batches at once, off-heap and in Python, so Spark's 64 MB default uses too much memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

_ARCHIVE_NAME = "casecurve-for-workers.zip"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors via the shared scratch directory.

    Also lowers the Arrow batch size, unless the session already sets one.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    if spark.sparkContext in _prepared_contexts:
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for archive_path, module in _iter_modules(files("casecurve"), "casecurve"):
            archive.writestr(archive_path, module.read_bytes())
    folder = HadoopFolder(spark, new_scratch_path(spark, "library"))
    folder.create(_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
    _prepared_contexts.add(spark.sparkContext)


def map_texts(
    func: Callable[[list[bytes]], Sequence], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must take a list of UTF-8 texts and return one value per text.

    Only ``text_col`` is sent to Python. Nulls are passed as empty bytes.
    """
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(batch), arrow_type) for batch in batch_texts(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    text_udf = F.arrow_udf(apply_in_batches, result_type).asNondeterministic()
    return text_udf(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def batch_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive texts in batches of at most ``TEXT_BATCH_BYTES`` plus one text. Texts are never split."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = int(
            np.searchsorted(
                cumulative_bytes,
                cumulative_bytes[start] + TEXT_BATCH_BYTES,
                side="right",
            )
        )
        yield texts[start:end].to_pylist()
        start = end


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry

"""Read web archives (WARC, ISO 28500) into DataFrames and parse their records into columns."""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.llm.corpus import select_typed_columns
from casecurve.llm.workers import prepare_workers

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "number": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 16 * 2**20
_MAX_RECORD_BYTES = 2**31 - 2 * _BATCH_BYTES


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB into rows of ``path``, ``number`` and raw ``record`` bytes.

    Each task holds one file in memory as stored and decompresses it one record at a time. A corrupt file yields the
    records before the corruption, followed by one row with the ``error`` and a null ``record``.
    """
    prepare_workers(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        _split_files, "path string, number bigint, record binary, error string"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` (the raw bytes of one WARC record) into one row, using only built-in Spark functions.

    Returns ``record_id``, ``warc_type``, ``url``, ``captured_at`` (UTC), the raw ``warc_headers`` and a ``complete``
    flag, plus the ``status``, raw ``http_headers`` and undecoded ``payload`` for HTTP responses. Fields missing from
    a null, empty or malformed record are null. Extra input columns are ignored.
    """
    warc_headers = F.col("head")
    block = F.col("block")
    http_headers = F.col("http_head")
    content_length = get_header(warc_headers, "Content-Length").try_cast("int")
    is_http = http_headers.startswith("HTTP/")
    is_complete = (F.octet_length(block) == content_length) & ~warc_headers.rlike(
        r"(?i)\nWARC-(Truncated|Segment-Number):"
    )
    return (
        select_typed_columns(records, record="binary")
        .withColumn("head", evaluate_once(_header_block(F.col("record"))))
        .select(
            "head",
            evaluate_once(
                F.substr("record", _body_offset(warc_headers), content_length)
            ).alias("block"),
        )
        .withColumn("http_head", evaluate_once(_header_block(block)))
        .select(
            get_header(warc_headers, "WARC-Record-ID").alias("record_id"),
            F.lower(get_header(warc_headers, "WARC-Type")).alias("warc_type"),
            F.btrim(get_header(warc_headers, "WARC-Target-URI"), F.lit("<>")).alias(
                "url"
            ),
            get_header_timestamp(warc_headers, "WARC-Date").alias("captured_at"),
            warc_headers.alias("warc_headers"),
            is_complete.eqNullSafe(True).alias("complete"),
            F.regexp_extract(F.left(http_headers, F.lit(20)), r"^HTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            F.when(is_http, F.make_valid_utf8(http_headers)).alias("http_headers"),
            F.when(is_http, F.substr(block, _body_offset(http_headers))).alias(
                "payload"
            ),
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, matching its name case-insensitively, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(headers, rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])", 1), F.lit("")
    )


def get_header_timestamp(headers: Column, name: str) -> Column:
    """Parse a WARC header's UTC timestamp as ``timestamp_ntz``. Returns null if it is missing or invalid."""
    return get_header(headers, name).try_cast("timestamp_ntz")


def parse_header_fields(headers: Column) -> Column:
    """Parse the headers after the start line into ordered ``name`` and ``value`` structs, joining folded lines."""
    lines = F.regexp_extract_all(
        F.regexp_replace(headers, r"\r\n[ \t]+", " "), F.lit(r"\n([^:\r\n]+:[^\r\n]*)")
    )

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(lines, parse_field)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that Spark does not inline it into every filter that references it."""
    return F.explode(F.array(expr))


def _header_block(content: Column) -> Column:
    return F.substring_index(content.cast("string"), _BLANK_LINE, 1)


def _body_offset(headers: Column) -> Column:
    return F.octet_length(headers) + len(_BLANK_LINE) + 1


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record_index, (record, error) in enumerate(
                _iter_records(content.as_py())
            ):
                rows.append(
                    {
                        "path": path,
                        "number": record_index,
                        "record": record,
                        "error": error,
                    }
                )
                buffered_bytes += len(record or error)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(content: bytes) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield ``(record, error)`` pairs, splitting by Content-Length because a payload may itself look like a record."""
    stream = (
        gzip.open(BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else BytesIO(content)
    )
    try:
        for headers in filter(bytes.strip, stream):
            if headers.startswith(b"WARC/"):
                headers += b"".join(takewhile(bytes.strip, stream))
            if not (length_match := _CONTENT_LENGTH_PATTERN.search(headers)):
                raise EOFError(
                    "No WARC header with a Content-Length where a record should begin"
                )
            if int(length_match[1]) > _MAX_RECORD_BYTES:
                raise EOFError("A record claims more bytes than a row can hold")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise EOFError("The file ends within a record")
            yield headers + b"\r\n" + block, None
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield None, str(exc)

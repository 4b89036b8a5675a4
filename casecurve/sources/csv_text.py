"""Parse CSV files stored as text in a column, using each file's own header.

Spark's CSV reader applies one column order to all files and tolerates malformed quoting. Delivered files need
per-file column order and strict quoting, so they are parsed here with built-in string functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas (RFC 4180).
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the non-empty ``*.csv`` files in a folder, using the ``report_files`` schema.

    ``received_at`` is the modification time, so a rewritten file counts as a new delivery with the same name.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(folder)
    )
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "path AS file_name",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS received_at",
        "string(content) AS csv_text",
    )


def parse_csv_text(
    files_df: DataFrame, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Parse ``text_column`` into one row per non-empty data line, passing through the file's other columns.

    ``columns`` are matched against the header case-insensitively, with ``/`` normalized to ``_``; for duplicate
    headers the first is used. Values are unquoted strings, or null if missing or empty. ``line`` is the raw line and
    ``line_number`` starts at 1 for the header. ``reason`` is null for a valid line, and otherwise
    ``bad_header``, ``bad_quoting`` or ``wrong_field_count``.
    """
    passthrough_columns = [name for name in files_df.columns if name != text_column]
    header = F.regexp_replace(
        F.split(text_column, _LINE_END, 2)[0], _BYTE_ORDER_MARK, ""
    )
    header_names = F.transform(
        _split_fields("_header"),
        lambda name: F.translate(F.lower(_unquote(name)), "/", "_"),
    )
    positions = (
        F.nullifzero(F.array_position("_names", name)).cast("int").alias(name)
        for name in columns
    )
    with_header_df = (
        files_df.withColumn("_header", header)
        .withColumn("_names", header_names)
        .select(
            *files_df.columns,
            F.col("_header").rlike(_RECORD_PATTERN).alias("_header_sound"),
            F.size("_names").alias("_width"),
            F.struct(*positions).alias("_position"),
        )
    )
    lines_df = (
        with_header_df.select(
            "*", F.posexplode(F.split(text_column, _LINE_END)).alias("_index", "line")
        )
        .drop(text_column)
        .filter((F.col("_index") > 0) & (F.col("line") != ""))
        # File sizes are heavily skewed, so rebalance the lines before the expensive parsing step.
        .hint("rebalance")
    )
    reject_reason = (
        F.when(~F.col("_header_sound"), "bad_header")
        .when(~F.col("line").rlike(_RECORD_PATTERN), "bad_quoting")
        .when(F.size("_fields") != F.col("_width"), "wrong_field_count")
    )
    values = (
        F.nullif(
            _unquote(F.try_element_at("_fields", f"_position.{name}")), F.lit("")
        ).alias(name)
        for name in columns
    )
    return lines_df.withColumn("_fields", _split_fields("line")).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("line_number"),
        "line",
        *values,
        reject_reason.alias("reason"),
    )


def _split_fields(line_column: str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line_column), F.lit(f",({_FIELD_PATTERN})")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)

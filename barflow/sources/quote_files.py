"""Load downloaded CSV quote files, parsing each with its own header.

Spark's CSV reader applies one header to every file in a scan, but these files have different column layouts.
Each file is therefore read as a single row of text and split into lines and fields with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    try_url_decode,
    when,
)

from barflow.functions.parsing import csv_fields, csv_lines
from barflow.operators.cleaning import (
    CLOSE_NAMES,
    OPTIONAL_NAMES,
    REQUIRED_NAMES,
    parse_field,
)
from barflow.operators.frames import alias_columns, union_by_name
from barflow.operators.series import get_latest_versions
from barflow.sources.tables import BAR_KEY, BAR_VALUES

OK = "ok"
# File name format: an optional file ID and "@", then the percent-encoded symbol up to a dot or an underscore.
_FILE_NAME_PATTERN = r"/(?:(-?[0-9]+)@)?([^/_.]*)[^/]*$"


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``*.csv`` files in ``folder``, including empty ones, as rows of ``path``, ``file_id``,
    ``modified_at``, ``symbol`` and ``body``.

    ``17@BRK%2EB_march.csv`` has ``file_id`` 17 and symbol ``BRK.B``; ``ACME.csv`` has a null ``file_id``.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    # The scan skips zero-byte files, so recover them from its input file listing.
    listing_df = spark.range(1).select(
        explode(lit(files_df._jdf.inputFiles())).alias("path")
    )
    scanned_df = files_df.withColumn("path", _normalize_path("_metadata.file_path"))
    empty_files_df = listing_df.select(_normalize_path("path").alias("path")).join(
        scanned_df, "path", "left_anti"
    )
    file_id, symbol = (
        regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return union_by_name(scanned_df, empty_files_df).select(
        "path",
        file_id.try_cast("bigint").alias("file_id"),
        col("modificationTime").alias("modified_at"),
        _percent_decode(symbol).alias("symbol"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its header ``status``, ``layout`` (each bar column's index) and data lines."""
    lines, header = col("lines"), col("header")
    header_names = transform(csv_fields(get(lines, 0)), lambda field: trim(field))
    close_column = coalesce(
        *[when(array_contains(header, name), name) for name in CLOSE_NAMES]
    )
    status = (
        when(header.isNull(), "empty")
        .when(size(array_distinct(header)) < size(header), "repeated_name")
        .when(col("close_column").isNull(), "no_close")
        .when(
            size(array_except(lit(list(REQUIRED_NAMES.values())), header)) > 0,
            "missing_column",
        )
        .otherwise(OK)
    )
    column_mapping = {**REQUIRED_NAMES, **OPTIONAL_NAMES, "close": col("close_column")}
    layout = {
        column: (array_position(header, name) - 1).cast("int")
        for column, name in column_mapping.items()
    }
    return (
        files_df.withColumn("lines", csv_lines("body"))
        .withColumn("header", header_names)
        .withColumn("close_column", close_column)
        .select(
            "file_id",
            "symbol",
            status.alias("status"),
            "close_column",
            coalesce(array_size(header), lit(0)).alias("column_count"),
            struct(*alias_columns(layout)).alias("layout"),
            F.slice(lines, 2, size(lines)).alias("lines"),
        )
    )


def parse_lines(validated_df: DataFrame) -> DataFrame:
    """Parse each data line of the valid files into a typed row, setting ``reason`` on rejected lines.

    ``line_no`` is the 1-based position among a file's non-empty data lines.
    """
    exploded_lines = posexplode(when(col("status") == OK, col("lines"))).alias(
        "line_no", "line"
    )
    lines_df = validated_df.select(
        "file_id", "symbol", "column_count", "layout", exploded_lines
    )
    fields_df = lines_df.withColumn("fields", csv_fields("line"))
    raw_df = fields_df.withColumns(
        {name: _field_text(col("fields"), name) for name in ("ts", *BAR_VALUES)}
    )
    typed_df = raw_df.withColumns(
        {name: parse_field(name, col(name)) for name in ("ts", *BAR_VALUES)}
    )
    reason = _rejection_reason(col("fields"), col("ts"))
    return typed_df.select(
        "file_id",
        (col("line_no") + 1).alias("line_no"),
        "line",
        reason.alias("reason"),
        *BAR_KEY,
        *BAR_VALUES,
    )


def get_latest_valid_bars(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid bars by symbol and timestamp, keeping the highest ``file_id``, then the highest ``line_no``."""
    valid_df = lines_df.where(col("reason").isNull()).select(
        *BAR_KEY,
        struct("file_id", "line_no").alias("source"),
        struct(*BAR_VALUES).alias("bar"),
    )
    return get_latest_versions(valid_df, BAR_KEY, "source").select(
        *BAR_KEY, "bar.*", "source.file_id"
    )


def rejected_files(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("status") != OK).select(
        "file_id", "symbol", col("status").alias("reason")
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("reason").isNotNull()).select(
        "file_id", "symbol", "line_no", "line", "reason"
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's validation status, close column, and counts of columns, data lines and rejected lines."""

    def is_rejected(fields: Column) -> Column:
        return _rejection_reason(
            fields, parse_field("ts", _field_text(fields, "ts"))
        ).isNotNull()

    rejected_count = size(
        F.filter(transform("lines", lambda line: csv_fields(line)), is_rejected)
    )
    return validate_headers(files_df).select(
        "file_id",
        "symbol",
        "status",
        "close_column",
        "column_count",
        size("lines").cast("long").alias("data_lines"),
        when(col("status") == OK, rejected_count).cast("long").alias("rejected_lines"),
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _normalize_path(uri_column: str) -> Column:
    return _percent_decode(regexp_replace(uri_column, "^file:/+", "file:/"))


def _field_text(fields: Column, name: str) -> Column:
    return get(fields, col("layout")[name])


def _rejection_reason(fields: Column, ts: Column) -> Column:
    return when(size(fields) != col("column_count"), "field_count").when(
        ts.isNull(), "bad_date"
    )

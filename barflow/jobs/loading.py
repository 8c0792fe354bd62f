"""Ingestion and export jobs that convert between external formats and typed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from barflow.jobs.outputs import Reports, Tables, write_reports
from barflow.operators.cleaning import (
    get_current_bars,
    get_current_quotes,
    undated_quotes,
)
from barflow.operators.profiling import profile_text_table
from barflow.sources import quote_files
from barflow.sources.csv_files import (
    export_bars,
    read_csv,
    read_exported_bars,
    write_csv,
)
from barflow.sources.tables import conform_to_schema
from barflow.workspace import releases_scratch, save_parquet, stage


def clean_quote_feed(raw_quotes: DataFrame, out: str) -> Tables:
    """Parse raw quotes into typed ``bars``, and quarantine rows without a valid date in ``undated_quotes``."""
    raw_quotes = conform_to_schema(raw_quotes, "raw_quotes")
    reports = {
        "bars": lambda: get_current_quotes(raw_quotes),
        "undated_quotes": lambda: undated_quotes(raw_quotes),
    }
    return write_reports(raw_quotes.sparkSession, reports, out)


@releases_scratch
def load_quote_files(files: DataFrame, out: str) -> Tables:
    """Parse downloaded quote files into ``bars``, and write ``rejected_files`` and ``rejected_lines`` with reasons."""
    reports = _build_file_reports(conform_to_schema(files, "quote_files"))
    return write_reports(
        files.sparkSession,
        {**reports, "bars": lambda: reports["bars"]().drop("file_id")},
        out,
    )


@releases_scratch
def load_download_folder(spark: SparkSession, folder: str, out: str) -> Tables:
    """Load a folder of CSV downloads into ``bars`` using each file's header, quarantining invalid files and lines.

    Overlapping bars are deduplicated by latest file modification time, then by the highest number in the file name.
    """
    precedence_cols = ("modified_at", "file_id", "path")
    reports = _build_file_reports(
        quote_files.read_downloads(spark, folder).withColumn(
            "file_id", struct(*precedence_cols)
        )
    )

    def with_file_metadata(report: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: report().withColumns(
            {name: col("file_id")[name] for name in precedence_cols}
        )

    return write_reports(
        spark,
        {name: with_file_metadata(report) for name, report in reports.items()},
        out,
    )


def _build_file_reports(files: DataFrame) -> Reports:
    validated_df = quote_files.validate_headers(files)
    lines_df = stage(quote_files.parse_lines(validated_df), "quote-lines")
    return {
        "bars": lambda: quote_files.get_latest_valid_bars(lines_df),
        "rejected_files": lambda: quote_files.rejected_files(validated_df),
        "rejected_lines": lambda: quote_files.rejected_lines(lines_df),
    }


def export_current_bars(price_bars: DataFrame, out: str) -> Tables:
    """Export the latest version of each bar as CSV with a header, overwriting any previous export."""
    export_bars(get_current_bars(conform_to_schema(price_bars, "price_bars")), out)
    return {"bars": read_exported_bars(price_bars.sparkSession, out)}


def profile_export(export: DataFrame, out: str) -> Tables:
    """Write a table of string columns as CSV with a header, and ``profile`` each column's type and completeness."""
    spark = export.sparkSession
    write_csv(export, f"{out}/export")
    loaded_df = read_csv(spark, f"{out}/export", export.schema)
    profile_df = save_parquet(profile_text_table(loaded_df), f"{out}/profile")
    return {"export": loaded_df, "profile": profile_df}

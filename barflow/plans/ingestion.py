"""Loading, cleaning, exporting and merging quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.loading import (
    clean_quote_feed,
    export_current_bars,
    load_quote_files,
    profile_export,
)
from barflow.jobs.nightly import merge_quotes, run_nightly
from barflow.operators.cleaning import find_parse_failures
from barflow.operators.profiling import apply_inferred_types, profile_text_table
from barflow.sources.quote_files import audit_files
from barflow.sources.tables import read_table
from barflow.workspace import reserve_scratch_folder


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw quotes into typed bars, deduplicate by symbol and timestamp, and quarantine rows with invalid dates."""
    return clean_quote_feed(
        read_table(spark, data_dir, "raw_quotes"),
        reserve_scratch_folder(spark, "quotes"),
    )["bars"]


def quote_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date, price and volume field in the raw quotes that fails to parse."""
    return find_parse_failures(read_table(spark, data_dir, "raw_quotes"))


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's validation status, close column and rejected line count."""
    return audit_files(read_table(spark, data_dir, "quote_files"))


def ingest_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloaded CSV files with varying schemas into a single typed bar table."""
    return load_quote_files(
        read_table(spark, data_dir, "quote_files"),
        reserve_scratch_folder(spark, "quote-files"),
    )["bars"]


def export_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current bars to CSV with a header and read them back in a lossless round trip."""
    return export_current_bars(
        read_table(spark, data_dir, "price_bars"),
        reserve_scratch_folder(spark, "export"),
    )["bars"]


def merge_quotes_into_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the second vendor's quotes into the bar store and return the merged bars."""
    tables = [
        read_table(spark, data_dir, name) for name in ("price_bars", "raw_quotes")
    ]
    return merge_quotes(*tables, reserve_scratch_folder(spark, "bar-store"))["bars"]


def nightly_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new quotes, rebuild the features and return the latest signal for each symbol."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("price_bars", "raw_quotes", "saved_tree")
    ]
    return run_nightly(*tables, reserve_scratch_folder(spark, "nightly"))["signals"]


def subscriber_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the untyped churn export, reporting each column's inferred type and completeness."""
    return profile_export(
        read_table(spark, data_dir, "subscribers"),
        reserve_scratch_folder(spark, "subscribers"),
    )["profile"]


def typed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-numeric columns of the untyped churn export to their inferred types."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    return apply_inferred_types(subscribers_df, profile_text_table(subscribers_df))

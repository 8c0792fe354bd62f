"""Parquet streaming sources, and a ``foreachBatch`` runner for updating stored tables.

These jobs accept arbitrarily late data, so they set no watermark. Spark may replay a micro-batch after a
restart, so every update is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.numeric import bin_range, equal_width_bin
from barflow.operators.frames import record
from barflow.operators.groups import with_group_aggregate
from barflow.sources.tables import conform_to_schema, get_schema_ddl
from barflow.workspace import parquet_writer

# The arrival timestamp and sequence ID columns of each table.
ARRIVAL_COLUMNS = {
    "price_bars": ("received_at", "bar_id"),
    "raw_quotes": ("received_at", "quote_id"),
    "direction_scores": ("logged_at", "score_id"),
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(
    df: DataFrame, table: str, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches, e.g. for a backfill.

    The rows are copied to the new folder ``landing_dir`` and partitioned, without a shuffle, by arrival time,
    or by sequence ID if they all have the same arrival time.
    """
    spark, (arrival_time, sequence_id) = df.sparkSession, ARRIVAL_COLUMNS[table]
    arrival_time = unix_seconds(arrival_time)
    sequence_id = col(sequence_id).cast("double")
    spans = col("spans")
    ranges = record(
        time=when(F.min(arrival_time) < F.max(arrival_time), bin_range(arrival_time)),
        number=bin_range(sequence_id),
    )
    time_bin = equal_width_bin(arrival_time, spans.time, num_batches)
    id_bin = equal_width_bin(sequence_id, spans.number, num_batches)
    with_ranges_df = with_group_aggregate(
        conform_to_schema(df, table), (), "spans", ranges
    )
    binned_df = with_ranges_df.withColumn("delivery", coalesce(time_bin, id_bin)).drop(
        "spans"
    )
    parquet_writer(binned_df).partitionBy("delivery").save(landing_dir)
    files = (
        spark.read.schema(get_schema_ddl(table))
        .parquet(landing_dir, recursiveFileLookup=True)
        .inputFiles()
    )
    return read_feed(spark, landing_dir, table, math.ceil(len(files) / num_batches))


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, checkpointing to ``<store>/checkpoint`` to resume after a restart.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops once it has caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store}/checkpoint").start()

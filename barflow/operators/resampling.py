"""Resample bars to the daily frequency that next-day models expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, when

from barflow.functions.dates import utc_date


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and UTC ``trade_date``, ignoring nulls. A field null all day stays null."""

    def ts_if_not_null(price_column: str) -> Column:
        return when(col(price_column).isNotNull(), col("ts"))

    return bars.groupBy("symbol", utc_date("ts").alias("trade_date")).agg(
        min_by("open", ts_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", ts_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )

"""Logical partitioning for data skipping, so incremental jobs read only a small part of the stored history.

A bar's cell combines its UTC month with a hash bucket of its symbol. Stored files are sorted by cell, so a
cell filter prunes all other files, row groups and pages without needing a partition directory per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, year

from barflow.functions.dates import utc_date
from barflow.functions.numeric import ColumnOrName

CELL_COLUMN = "cell"
SYMBOL_BUCKETS = 1_024


def month_number(ts: ColumnOrName) -> Column:
    return year(utc_date(ts)) * 12 + F.month(utc_date(ts))


def cell_id(month: Column) -> Column:
    return (month * SYMBOL_BUCKETS + pmod(F.hash("symbol"), lit(SYMBOL_BUCKETS))).alias(
        CELL_COLUMN
    )


def with_cell(bars_df: DataFrame) -> DataFrame:
    return bars_df.withColumn(CELL_COLUMN, cell_id(month_number("ts")))


def build_cell_filter(df: DataFrame) -> Column:
    """Build a scan filter for the cells in ``df``. The cell count is bounded by the time range, not the row count.

    Falls back to a range predicate when the cell list is long and dense, since such an IN list prunes little
    and adds overhead to every query plan and task.
    """
    cells = df.select(CELL_COLUMN).distinct().toArrow()[CELL_COLUMN].to_pylist()
    if len(cells) > SYMBOL_BUCKETS and 2 * len(cells) > max(cells) - min(cells):
        return col(CELL_COLUMN).between(min(cells), max(cells))
    return (
        expr(f"{CELL_COLUMN} IN ({', '.join(map(str, cells))})")
        if cells
        else lit(False)
    )

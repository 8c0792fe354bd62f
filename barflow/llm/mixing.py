"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, documents are sorted by size and assigned consecutive intervals whose length is their expected
number of copies. After a random offset is added, a document is emitted once per integer in its interval. Its
copy count is therefore the expected value rounded up or down, and because adjacent documents have similar
sizes, the sampled word count stays close to the target.

The cumulative sum is computed in two levels, within slices and then across slice totals, so no task has to hold
an entire source. No task holds the full list of sources either, so each website can be its own source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from barflow.functions.draws import RandomGenerator
from barflow.llm.columns import make_unique_column_name
from barflow.llm.text import word_count
from barflow.operators.frames import explode_range
from barflow.workspace import stage

MAX_BROADCAST_SOURCES = 4_096
# Sizes below 2**32 fall into 128 classes, so there are at most 128 slices per source, plus _SLICES overall.
_CLASSES_PER_DOUBLING = 4
_SLICES, _MIN_SLICE_ROWS = 65_536, 128
# Decimal sums are exact, so they are order-independent and rounding cannot push them across a boundary.
_EXPECTATION = "decimal(18, 12)"
_LENGTH = "decimal(28, 12)"
_WEIGHT = "decimal(38, 18)"


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name, defaulting to 0 for unlisted sources."""
    source = col("source")
    return coalesce(
        *[
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ],
        lit(0.0),
    )


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return get(
        lit([float(weight) for weight in cycle]),
        (col("place") % len(cycle)).cast("int"),
    )


class CorpusMix:
    """A weighted mix of ``docs`` (``doc_id``, ``source``, ``text``) targeting ``budget`` times the total word count.

    ``weight`` is evaluated on a DataFrame with one row per ``source`` and the columns ``source_size``, ``rows``
    and ``place`` (the zero-based index in name order). Weights have 18 decimal places. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight.

    A null source is treated as a regular source. Texts with no words, including null and empty ones, are never
    sampled, nor are sources without a positive weight. Documents are never truncated. Ties on size are broken by
    a hash of the text and the id, which may be null, and duplicate rows count as separate documents. The result
    is deterministic for a given input and ``seed``, regardless of partitioning. Other columns do not affect
    sampling, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        budget: float,
        max_epochs: float,
        seed: int = 42,
    ) -> None:
        self._docs, self._seed = docs, seed
        self._sizes = stage(docs.select(*self._described()), "sizes")
        source_totals = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("rows")
        )
        sources = stage(
            _with_source_index(source_totals).withColumn(
                "weight", weight.cast(_WEIGHT)
            ),
            "sources",
        )
        self._sources, total_rows, total_words = sources.agg(
            count("*"), F.sum("rows"), F.sum("source_size")
        ).first()
        self.targets = _with_targets(sources, budget * (total_words or 0), max_epochs)
        self._slice_rows = max(_MIN_SLICE_ROWS, (total_rows or 0) // _SLICES + 1)

    def report(self) -> DataFrame:
        """Return each row's ``size``, ``source_size``, source ``target``, ``copies`` and sampled words (``taken``)."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        copies_df = self._with_copies(self._sizes)
        return copies_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per sampled copy."""
        copies_df = self._with_copies(
            self._docs.select(*self._described(), struct("*").alias("row"))
        )
        copy_col = make_unique_column_name(self._docs, "_copy")
        return copies_df.select(
            "row.*", explode_range(1, col("copies")).alias(copy_col)
        ).drop(copy_col)

    def _described(self) -> list[Column]:
        tiebreaker = RandomGenerator(["doc_id", "text"], self._seed).bits("order")
        return [
            col("doc_id"),
            col("source"),
            word_count("text").alias("size"),
            tiebreaker.alias("draw"),
        ]

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``. The join and the cumulative sum share one shuffle on ``slice``, which has no hot keys."""
        slice_starts = self._slice_starts()
        slice_starts = (
            broadcast(slice_starts)
            if self._sources <= MAX_BROADCAST_SOURCES
            else slice_starts
        )
        expected_copies = when(col("size") > 0, col("epochs")).otherwise(
            lit(0).cast(_EXPECTATION)
        )
        slice_window = (
            Window.partitionBy("slice")
            .orderBy("size", "draw")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        intervals_df = self._with_slices(rows).join(slice_starts, "slice")
        intervals_df = intervals_df.withColumn(
            "end", col("start") + F.sum(expected_copies).over(slice_window)
        )
        return intervals_df.withColumn(
            "copies",
            (floor("end") - floor(col("end") - expected_copies)).cast("bigint"),
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the ``slice`` partition key: source, size class and salt. Fewer than ``_SLICES`` classes are salted."""
        size_class = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING).alias(
            "size_class"
        )
        group_key = struct("source", size_class).alias("group")
        salt_counts = self._sizes.groupBy(group_key).agg(
            ceil(count("*") / self._slice_rows).alias("parts")
        )
        joined_df = rows.select("*", group_key).join(
            broadcast(salt_counts.where(col("parts") > 1)), "group", "left"
        )
        salt = pmod("draw", coalesce("parts", lit(1))).alias("part")
        return joined_df.withColumn("slice", struct("group", salt)).drop(
            "group", "parts"
        )

    def _slice_starts(self) -> DataFrame:
        """Return each slice's source statistics and its ``start`` in the source's randomly offset cumulative sum."""
        slice_counts = (
            self._with_slices(self._sizes)
            .groupBy("slice")
            .agg(count_if(col("size") > 0).alias("texts"))
        )
        joined_df = slice_counts.join(
            self.targets, col("slice.group.source").eqNullSafe(col("source"))
        )
        epochs = zeroifnull(try_divide("target", "source_size")).cast(_EXPECTATION)
        preceding_window = (
            Window.partitionBy("source")
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        n_preceding_texts = zeroifnull(F.sum("texts").over(preceding_window)).cast(
            "decimal(16, 0)"
        )
        offset = (
            RandomGenerator(["source"], self._seed).uniform("offset").cast(_EXPECTATION)
        )
        start = (n_preceding_texts * epochs + offset).cast(_LENGTH)
        return joined_df.select(
            "slice",
            "source_size",
            "target",
            epochs.alias("epochs"),
            start.alias("start"),
        )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Index sources in name order using range partitioning. Only per-partition counts are collected to the driver."""
    sort_order = asc_nulls_last("source")
    partitioned_df = stage(
        sources.repartitionByRange(sort_order).withColumn(
            "range", spark_partition_id()
        ),
        "source-ranges",
    )
    counts = dict(partitioned_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=0,
        )
    )
    local_index = (
        row_number()
        .over(Window.partitionBy("range").orderBy(sort_order))
        .cast("bigint")
        - 1
    )
    return partitioned_df.withColumn(
        "place", get(lit(offsets), "range") + local_index
    ).drop("range")


def _with_targets(
    sources: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weight times a global scale factor, limited to its epoch cap.

    Each iteration subtracts the capped sources from ``word_budget`` and redistributes the remainder. This is
    Newton's method on a concave function, so the scale converges from below in a few aggregations, regardless of
    the number of sources.
    """
    weight = col("weight").cast("double")
    cap = col("source_size") * float(max_epochs)
    weighted_sources = sources.where(weight > 0)

    def compute_next_scale(scale: float) -> float:
        is_capped = cap <= weight * scale
        agg_exprs = F.sum(when(is_capped, col("source_size"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_size, uncapped_weight = weighted_sources.agg(*agg_exprs).first()
        return (
            (word_budget - (capped_size or 0) * max_epochs) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )

    scale = 0.0
    while (next_scale := compute_next_scale(scale)) > scale:
        scale = next_scale
    target = when(weight > 0, least(cap, weight * scale)).otherwise(0.0)
    return sources.withColumns({"weight": weight, "target": target})

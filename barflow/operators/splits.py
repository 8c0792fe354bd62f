"""Hold-out splits and validation folds by row position.

Sizes are exact, and random choices depend only on the seed and on the columns that identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_mod,
    when,
)

from barflow.functions.draws import RandomGenerator
from barflow.functions.numeric import sum_columns, floor_div
from barflow.functions.windows import flag
from barflow.operators.blocks import HashBlockPlan
from barflow.operators.frames import (
    union_by_name,
    explode_range,
    explode_records,
    record,
)
from barflow.operators.groups import with_group_aggregate
from barflow.operators.series import KEYS, ORDER, Columns, Series

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
POSITION, LENGTH = "row_idx", "row_count"
_RANDOM_KEY = "_draw"
# Number of rolling folds sliced from each chunk of a series.
FOLDS_PER_STRETCH = 32


def to_fraction(share: float) -> Fraction:
    """Convert a share to a fraction to avoid floating-point error, so 0.07 of 100 rows is exactly 7."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(100_000)


def slice_rows(series: Series, start: Column | int, end: Column | int) -> DataFrame:
    """Return the rows of each series at positions ``[start, end)``, adding row numbers if missing."""
    numbered = series if POSITION in series.rows.columns else series.numbered()
    return numbered.to_frame().where(col(POSITION).between(start, end - 1)).drop(LENGTH)


def time_split(
    series: Series, train_share: float = 0.8, validation_share: float = 0.0
) -> DataFrame:
    """Add ``row_idx`` and ``split``, assigning the first ``train_share`` of each series to train and the rest to test.

    The last ``validation_share`` of the training rows is held out for validation.
    """
    position = col(POSITION)
    test_start = _floor_share(col(LENGTH), to_fraction(train_share))
    validation_start = _floor_share(test_start, 1 - to_fraction(validation_share))
    split = (
        when(position < validation_start, TRAIN)
        .when(position < test_start, VALIDATION)
        .otherwise(TEST)
    )
    return series.numbered().to_frame().withColumn("split", split).drop(LENGTH)


def build_shuffled_series(
    df: DataFrame, id_cols: Sequence[str], keys: Sequence[str] = (), seed: int = 42
) -> Series:
    """Return the rows of each group in a seeded random order. ``id_cols`` must be a unique key within a group."""
    keyed_df = df.withColumn(
        _RANDOM_KEY, RandomGenerator([*keys, *id_cols], seed).bits("order")
    )
    order = (_RANDOM_KEY, *id_cols)
    return (
        Series.of(keyed_df, keys, order)
        if keys
        else Series.arranged(keyed_df, HashBlockPlan((), order))
    )


def shuffle_rows(
    df: DataFrame, id_cols: Sequence[str], keys: Sequence[str] = (), seed: int = 42
) -> DataFrame:
    """Add ``row_no``, a zero-based random permutation of each group's rows, and the group's ``row_count``."""
    return (
        build_shuffled_series(df, id_cols, keys, seed)
        .numbered("row_no")
        .to_frame()
        .drop(_RANDOM_KEY)
    )


def random_split(
    df: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str] = (),
    *,
    test_share: float = 0.2,
    seed: int = 42,
    position: str = "row_no",
) -> DataFrame:
    """Add a random ``position`` and ``split``, with exactly ``ceil(test_share * n)`` test rows per group."""
    is_test = col(position) < _ceil_share(col(LENGTH), test_share)
    shuffled_df = (
        build_shuffled_series(df, id_cols, keys, seed).numbered(position).to_frame()
    )
    return shuffled_df.withColumn("split", _split_label(is_test)).drop(
        _RANDOM_KEY, LENGTH
    )


def block_split(
    df: DataFrame,
    id_cols: Sequence[str],
    *,
    block: int = 50,
    train: int = 40,
    seed: int = 123,
) -> DataFrame:
    """Add ``row_no`` and ``split``, using the first ``train`` of every ``block`` shuffled rows for training."""
    is_test = col("row_no") % block >= train
    return (
        shuffle_rows(df, id_cols, seed=seed)
        .withColumn("split", _split_label(is_test))
        .drop(LENGTH)
    )


def stratified_split(
    df: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str] = (),
    *,
    label: str = "label",
    classes: int = 2,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` as :func:`random_split` does, allocating test rows to classes by the largest remainder method."""
    counted, temp_cols = _with_class_counts(
        build_shuffled_series(df, id_cols, keys, seed), label, classes
    )
    sizes = [col(f"_size_{class_id}") for class_id in range(classes)]
    total = sum_columns(sizes)
    sized_df = counted.to_frame().withColumn("_places", _ceil_share(total, test_share))
    test_size = col("_places")
    floors, remainders = zip(
        *[_proportional_divmod(test_size, size, total) for size in sizes]
    )
    quotas_df = sized_df.withColumns(
        {"_floors": array(*floors), "_remainders": array(*remainders)}
    )
    floors, remainders, class_id = col("_floors"), col("_remainders"), col(label)
    unallocated = test_size - sum_columns(floors[i] for i in range(classes))
    remainder_rank = sum_columns(
        flag(
            (remainders[i] > remainders[class_id])
            | ((remainders[i] == remainders[class_id]) & (class_id > i))
        )
        for i in range(classes)
    )
    is_test = _rank_in_class(label, classes) < floors[class_id] + flag(
        remainder_rank < unallocated
    )
    return quotas_df.withColumn("split", _split_label(is_test)).drop(
        *temp_cols, _RANDOM_KEY, "_places", "_floors", "_remainders"
    )


def stratified_folds(
    series: Series, *, label: str = "label", classes: int = 2, folds: int = 5
) -> Series:
    """Add a one-based ``fold``, stratifying by class and preserving row order within each class.

    Per-class fold sizes come from a round-robin allocation of the rows sorted by class, with classes in order of
    first appearance. Each class's rows are then assigned consecutively to fold 1, fold 2 and so on.
    """
    class_id = col(label)
    first_keys = {
        f"_first_{i}": when(class_id == i, struct(*series.plan.order))
        for i in range(classes)
    }
    counted, temp_cols = _with_class_counts(series, label, classes, first_keys)
    sizes = [col(f"_size_{i}") for i in range(classes)]
    class_first_key = array(*first_keys)[class_id]
    start = sum_columns(
        flag(col(name) < class_first_key) * size
        for name, size in zip(first_keys, sizes)
    )
    position_cols = {
        "_from": start,
        "_to": start + array(*sizes)[class_id],
        "_rank": _rank_in_class(label, classes),
    }

    # The class occupies sorted positions [_from, _to). Each full round-robin cycle adds one row to every fold.
    cycles = floor_div(col("_to"), folds) - floor_div(col("_from"), folds)
    start_offset = col("_from") % folds
    end_offset = col("_to") % folds
    rank = col("_rank")
    fold_ends = [
        cycles * k + least(end_offset, lit(k)) - least(start_offset, lit(k))
        for k in range(1, folds)
    ]
    fold = sum_columns([lit(1), *[flag(rank >= fold_end) for fold_end in fold_ends]])
    return (
        counted.with_columns(position_cols)
        .with_columns({"fold": fold})
        .drop(*temp_cols, *first_keys, *position_cols)
    )


@dataclass(frozen=True)
class WalkForward:
    """Walk-forward folds over consecutive, complete test windows of ``test`` rows, starting at row ``start``.

    Each fold trains on the ``train`` rows before its test window, or on all earlier rows if ``train`` is None.
    ``start`` and ``test`` can be expressions over ``row_count``.
    """

    start: Column | int
    test: Column | int
    train: int | None = None

    @classmethod
    def last_blocks(cls, folds: int = 5) -> WalkForward:
        """Create time series cross-validation folds that test on the last ``folds`` of ``folds + 1`` equal blocks."""
        block_size = floor_div(col(LENGTH), folds + 1)
        return cls(start=col(LENGTH) - block_size * folds, test=block_size)

    @classmethod
    def rolling(cls, train: int = 252, test: int = 63) -> WalkForward:
        return cls(start=train, test=test, train=train)

    @classmethod
    def expanding(cls, initial: int = 500, test: int = 100) -> WalkForward:
        return cls(start=initial, test=test)

    def members(self, series: Series) -> DataFrame:
        """Return each row once per fold it belongs to, with ``row_idx``, a one-based ``fold``, ``split`` and that
        split's position range ``[start_idx, end_idx)``.

        Fold membership is derived from row position, which avoids joining a fold table.
        """
        position, fold = col(POSITION), col("fold")
        first_fold = greatest(self._fold_testing(position), lit(1))
        last_fold = self._fold_count()
        if self.train is not None:
            last_fold = least(last_fold, self._fold_testing(position + self.train))
        exploded = series.numbered().with_columns(
            {"fold": explode_range(first_fold, last_fold)}
        )
        candidates = replace(
            exploded, rows=exploded.rows.select("*", self._ranges(fold))
        )
        return slice_rows(candidates, col("start_idx"), col("end_idx")).withColumn(
            "fold", fold.cast("int")
        )

    def packed(
        self,
        df: DataFrame,
        fields: Sequence[Column | str],
        keys: Sequence[str] = KEYS,
        order: Sequence[str] = ORDER,
    ) -> DataFrame:
        """Collect rolling-fold :meth:`members` into one ``rows`` array of order columns and fields per fold and split.

        Folds overlap, so rows are collected once into chunks of bounded length, and copied into their folds only
        after the shuffle. A series that fits in one chunk skips row numbering. ``df`` should be cheap to scan.
        """
        if (
            not isinstance(self.test, int)
            or not isinstance(self.start, int)
            or self.start != self.train
        ):
            raise ValueError("only rolling folds have a bounded size and can be packed")
        position = col(POSITION)
        chunk = col("_stretch")
        fold = col("fold")
        step = FOLDS_PER_STRETCH * self.test
        sized_df = with_group_aggregate(df, keys, LENGTH, F.count("*")).where(
            self._fold_count() >= 1
        )
        is_short = col(LENGTH) <= self.train + step
        long_df = (
            Series.of(sized_df.where(~is_short).drop(LENGTH), keys, order)
            .numbered()
            .to_frame()
        )
        chunk_ids = explode_range(
            greatest(floor_div(position - self.train, step), lit(0)),
            floor_div(position, step),
        )
        assigned_df = union_by_name(
            sized_df.where(is_short).withColumn("_stretch", lit(0)),
            long_df.withColumn("_stretch", chunk_ids),
        )
        sorted_rows = sort_array(collect_list(struct(*order, *fields)))
        chunks_df = assigned_df.groupBy(*keys, LENGTH, chunk).agg(
            sorted_rows.alias("rows")
        )
        fold_offset = chunk * FOLDS_PER_STRETCH
        folds = explode_range(
            fold_offset + 1, least(fold_offset + FOLDS_PER_STRETCH, self._fold_count())
        )
        start, end = col("start_idx"), col("end_idx")
        rows = F.slice(
            "rows", (start - chunk * step + 1).cast("int"), (end - start).cast("int")
        )
        ranges_df = chunks_df.withColumn("fold", folds).select("*", self._ranges(fold))
        return ranges_df.select(
            *keys,
            fold.cast("int").alias("fold"),
            "split",
            start,
            end,
            rows.alias("rows"),
        )

    def bounds(self, series: Series) -> DataFrame:
        """Return one row per fold with its train and test sizes and the first order column's value at each boundary.

        Only boundary rows are shuffled. Listing the members of expanding folds instead would be
        quadratic in the series length.
        """
        keys = series.plan.keys
        order_col = series.plan.order[0]
        position = col(POSITION)
        fold_count = self._fold_count()
        offsets = {"train_last": 1, "test_first": 0, "test_last": 1 - lit(self.test)}
        if self.train is not None:
            offsets["train_first"] = self.train
        boundaries = array(
            *[
                when(
                    try_mod(position + offset - self.start, lit(self.test)) == 0,
                    struct(
                        lit(bound).alias("end"),
                        self._fold_testing(position + offset).alias("fold"),
                    ),
                )
                for bound, offset in offsets.items()
            ]
        )
        numbered_df = series.numbered(minima={"_origin": col(order_col)}).to_frame()
        boundary_df = numbered_df.select(
            *keys, order_col, "_origin", LENGTH, inline(boundaries)
        ).where(col("fold").between(1, fold_count))
        values = {
            bound: F.max(when(col("end") == bound, col(order_col))) for bound in offsets
        }
        values.setdefault("train_first", F.max("_origin"))
        test_start = (col("fold") - 1) * self.test + self.start
        return boundary_df.groupBy(*keys, col("fold").cast("int").alias("fold")).agg(
            F.max(test_start if self.train is None else lit(self.train))
            .cast("long")
            .alias("train_rows"),
            F.max(lit(self.test)).cast("long").alias("test_rows"),
            *[
                values[bound].alias(f"{bound}_{order_col}")
                for bound in ("train_first", "train_last", "test_first", "test_last")
            ],
        )

    def _ranges(self, fold: Column) -> Column:
        """Explode a fold into its train and test splits with their position ranges."""
        test_start = (fold - 1) * self.test + self.start
        train_start = (
            lit(0).cast("long") if self.train is None else test_start - self.train
        )
        return explode_records(
            [
                record(split=TRAIN, start_idx=train_start, end_idx=test_start),
                record(
                    split=TEST, start_idx=test_start, end_idx=test_start + self.test
                ),
            ]
        )

    def _fold_testing(self, position: Column) -> Column:
        """Return the fold whose test window would include ``position``, or a value below 1 before the first fold."""
        return floor_div(position - self.start, self.test) + 1

    def _fold_count(self) -> Column:
        return floor_div(col(LENGTH) - self.start, self.test)


def _floor_share(count: Column, share: Fraction) -> Column:
    return floor_div(count * share.numerator, share.denominator)


def _ceil_share(count: Column, share: float) -> Column:
    return -_floor_share(-count, to_fraction(share))


def _proportional_divmod(
    count: Column, size: Column, total: Column
) -> tuple[Column, Column]:
    """Compute ``divmod(count * size, total)``, using slower decimal arithmetic only if a bigint could overflow."""
    fits_bigint = total < 2**31
    product = count * size
    decimal_product = count.cast("decimal(19,0)") * size
    quotient = when(fits_bigint, floor_div(product, total)).otherwise(
        floor_div(decimal_product, total)
    )
    return quotient, when(fits_bigint, product % total).otherwise(
        (decimal_product % total).cast("long")
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _with_class_counts(
    series: Series, label: str, classes: int, minima: Columns | None = None
) -> tuple[Series, list[str]]:
    """Add each class's inclusive running count (``_seen_<class_id>``) and series total (``_size_<class_id>``)."""
    class_flags = [flag(col(label) == class_id) for class_id in range(classes)]
    running_counts = {
        f"_seen_{class_id}": class_flags[class_id] for class_id in range(classes)
    }
    sizes = {f"_size_{class_id}": class_flags[class_id] for class_id in range(classes)}
    return series.with_aggregates(
        running=running_counts, totals=sizes, minima=minima
    ), [*running_counts, *sizes]


def _rank_in_class(label: str, classes: int) -> Column:
    return array(*[f"_seen_{class_id}" for class_id in range(classes)])[col(label)] - 1

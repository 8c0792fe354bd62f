"""Descriptive statistics. Each is a partial aggregate per task followed by a small shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    stddev_pop,
    stddev_samp,
    struct,
    trim,
    try_element_at,
    when,
)

from barflow.functions.dates import whole_days_between
from barflow.functions.numeric import (
    sum_columns,
    bin_range,
    equal_width_bin,
    finite_or_null,
    quoted_col,
    rate,
    ratio,
)
from barflow.functions.parsing import PLAIN_DECIMAL, PLAIN_INTEGER
from barflow.operators.frames import (
    aggregate_to_rows,
    union_by_name,
    explode_range,
    explode_records,
    record,
)
from barflow.operators.groups import with_group_aggregate
from barflow.operators.indicators import with_indicators
from barflow.operators.series import KEYS, ORDER, Series

# Candidate types for schema inference on string columns, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to several columns in one pass, returning one row per group and ``column_name``."""
    return aggregate_to_rows(
        df,
        by,
        (
            record(column_name=name, **build_aggregates(quoted_col(name)))
            for name in columns
        ),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, declared type and non-null count, along with the total row count."""
    records = [
        record(
            column_name=name,
            column_no=position,
            data_type=dtype,
            total_rows=F.count("*"),
            present_rows=F.count(quoted_col(name)),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return aggregate_to_rows(df, (), records)


def profile_text_table(df: DataFrame) -> DataFrame:
    """Return each string column's position, the narrowest type that fits all its values, and its non-missing count.

    Values are trimmed first; nulls and empty strings count as missing.
    """
    cells = df.select(
        posexplode(array(*[trim(quoted_col(name)) for name in df.columns])).alias(
            "index", "text"
        )
    )
    text = col("text")
    type_rank = (
        when(text.rlike(PLAIN_INTEGER), 0)
        .when(text.rlike(PLAIN_DECIMAL), 1)
        .when(text != "", 2)
    )
    # Add one uncounted placeholder per column so that an empty table still reports its columns.
    placeholders = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    type_ranks = cells.select(
        "index", type_rank.alias("width"), lit(1).alias("counted")
    ).union(placeholders)
    return (
        type_ranks.groupBy("index")
        .agg(
            get(lit(df.columns), col("index")).alias("column_name"),
            (col("index") + 1).alias("column_no"),
            get(lit(list(INFERRED_TYPES)), coalesce(F.max("width"), lit(2))).alias(
                "inferred_type"
            ),
            F.sum("counted").alias("total_rows"),
            F.count("width").alias("present_rows"),
        )
        .drop("index")
    )


def apply_inferred_types(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast the columns that :func:`profile_text_table` found to be numeric."""
    dtypes = dict(profile.select("column_name", "inferred_type").collect())
    casts = {
        name: trim(quoted_col(name)).try_cast(dtype)
        for name, dtype in dtypes.items()
        if dtype != "string"
    }
    return df.withColumns(casts)


def missing_report(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percentage of null, NaN and infinite values for the columns that have any."""
    float_columns = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("double", "float")
    ]
    counts = aggregate_per_column(
        df.withColumns(
            {name: finite_or_null(quoted_col(name)) for name in float_columns}
        ),
        columns,
        lambda value: {
            "total_rows": F.count("*"),
            "missing_rows": F.count("*") - F.count(value),
        },
        by,
    )
    missing = col("missing_rows")
    return counts.where(missing > 0).withColumn(
        "missing_pct", missing * 100 / col("total_rows")
    )


def sample_std(value: Column) -> Column:
    """Aggregate to the sample standard deviation, exactly 0 for constant values regardless of partial merge order."""
    return when(
        F.count(value) > 1,
        when(_is_non_constant(value), stddev_samp(value)).otherwise(0.0),
    )


def population_std(value: Column) -> Column:
    """Aggregate to the population standard deviation, exactly 0 for constant values."""
    return when(
        F.count(value) > 0,
        when(_is_non_constant(value), stddev_pop(value)).otherwise(0.0),
    )


def column_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's non-null values."""

    def build_aggregates(column: Column) -> dict[str, Column]:
        value = column.cast("double")
        return {
            "value_count": F.count(value),
            "mean_value": avg(value),
            "std_value": sample_std(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns, build_aggregates, by)


def summarize_series(
    bars: DataFrame, keys: Sequence[str] = KEYS, *, version: str | None = None
) -> DataFrame:
    """Compute the bar count, time span and bar-to-bar return statistics of each series."""
    returns = with_indicators(bars, ["close_return"], keys, version=version)
    return returns.groupBy(*keys).agg(
        F.count("*").alias("bar_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        whole_days_between(F.min("ts"), F.max("ts")).alias("span_days"),
        F.count("close_return").alias("return_count"),
        avg("close_return").alias("return_mean"),
        stddev_samp("close_return").alias("return_std"),
    )


def head_and_tail(
    df: DataFrame,
    count: int = 5,
    keys: Sequence[str] = KEYS,
    order: Sequence[str] = ORDER,
    *,
    version: str | None = None,
) -> DataFrame:
    """Return the first and last ``count`` rows of each series, with ``row_idx``, ``bar_count`` and head/tail flags."""
    numbered = (
        Series.of(df, keys, order, version=version)
        .numbered("row_idx", "bar_count")
        .to_frame()
    )
    position = col("row_idx")
    flags = {
        "in_head": position < count,
        "in_tail": position >= col("bar_count") - count,
    }
    return numbered.withColumns(flags).where(col("in_head") | col("in_tail"))


def class_distribution(
    df: DataFrame,
    column: str,
    class_names: Sequence[str],
    by: Sequence[str] = (),
    *,
    class_column: str = "class_name",
    count_column: str = "row_count",
) -> DataFrame:
    """Return the count and share of each class, including zero counts. Rows without a class are ignored."""
    counts = [count_if(col(column) == code) for code in range(len(class_names))]
    total = sum_columns(counts)
    records = [
        record(**{class_column: name, count_column: count}, share=rate(count, total))
        for name, count in zip(class_names, counts)
    ]
    return aggregate_to_rows(df, by, records)


def pair_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The result is null with fewer than two such rows or if either column is constant across them, where
    ``corr`` would fail or return NaN.
    """
    if not by:
        # An all-null row does not affect the aggregates, but ensures an empty table still reports every pair.
        df = union_by_name(df, df.sparkSession.range(0, 1, 1, 1).select())
    values = {name: col(name).cast("double") for pair in pairs for name in pair}
    exploded = df.select(
        *by,
        explode_records(
            record(pair=i, x=values[a], y=values[b]) for i, (a, b) in enumerate(pairs)
        ),
    )
    x, y = col("x"), col("y")
    pairwise_complete = exploded.withColumns(
        {"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)}
    )
    pearson = ratio(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    names_a, names_b = (lit(list(names)) for names in zip(*pairs))
    return (
        pairwise_complete.groupBy(*by, "pair")
        .agg(
            get(names_a, col("pair")).alias("column_a"),
            get(names_b, col("pair")).alias("column_b"),
            F.count(x).alias("pair_count"),
            when(_is_non_constant(x) & _is_non_constant(y), pearson).alias(
                "correlation"
            ),
        )
        .drop("pair")
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the correlation of every ordered pair of columns, including the diagonal."""
    upper_triangle = pair_correlations(
        df, list(combinations_with_replacement(columns, 2)), by
    )
    a, b = col("column_a"), col("column_b")
    symmetric_pairs = array_distinct(
        array(record(column_a=a, column_b=b), record(column_a=b, column_b=a))
    )
    return upper_triangle.select(*by, inline(symmetric_pairs), "correlation")


def histogram(
    df: DataFrame, column: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Count finite values in equal-width bins between each group's min and max, including empty bins."""
    values = df.select(*by, finite_or_null(column).alias("value")).dropna(
        subset="value"
    )
    span, bin_index = col("span"), col("bin")
    binned = with_group_aggregate(values, by, "span", bin_range("value")).groupBy(
        *by,
        span["low"].alias("low"),
        span["high"].alias("high"),
        equal_width_bin("value", span, bins).alias("bin"),
    )
    counts = map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    groups = binned.count().groupBy(*by, "low", "high").agg(counts)
    width = (col("high") - col("low")) / bins
    return groups.withColumn("bin", explode_range(0, bins - 1)).select(
        *by,
        "bin",
        (col("low") + bin_index * width).alias("bin_low"),
        (col("low") + (bin_index + 1) * width).alias("bin_high"),
        coalesce(try_element_at("counts", bin_index), lit(0)).alias("row_count"),
    )


def pair_density(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram of each column pair for a scatter matrix. All groups use the same bin edges."""
    values = df.select(*by, *[finite_or_null(name).alias(name) for name in columns])
    with_spans = with_group_aggregate(
        values, (), "spans", record(**{name: bin_range(name) for name in columns})
    )
    binned = with_spans.select(
        *by,
        *[
            equal_width_bin(name, col("spans")[name], bins).alias(name)
            for name in columns
        ],
    )
    pairs = explode_records(
        record(column_x=x, column_y=y, bin_x=col(x), bin_y=col(y))
        for x, y in combinations(sorted(columns), 2)
    )
    bin_pairs = binned.select(*by, pairs).dropna(subset=["bin_x", "bin_y"])
    return bin_pairs.groupBy("column_x", "column_y", *by, "bin_x", "bin_y").agg(
        F.count("*").alias("row_count")
    )


def _is_non_constant(value: Column) -> Column:
    return F.min(value) < F.max(value)

"""Compute incremental updates for new bars without reading or recomputing the full history.

``history`` and ``new_bars`` can contain multiple versions of a bar, and both have the ``cell`` column from
:mod:`barflow.operators.cells`. Only the required cells are read, however late a bar arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    dayofmonth,
    desc,
    getbit,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from barflow.functions.dates import utc_date
from barflow.operators.cells import (
    CELL_COLUMN,
    cell_id,
    build_cell_filter,
    month_number,
)
from barflow.operators.exponential import MACD_COLUMNS, with_macd
from barflow.operators.frames import union_by_name, explode_range
from barflow.operators.groups import join_group_aggregates, shuffle_if_large
from barflow.operators.indicators import (
    CATALOGUE,
    Indicator,
    add_indicators,
    reach,
    with_indicators,
)
from barflow.operators.series import KEYS, Series, get_latest_versions
from barflow.sources.tables import BAR_KEY
from barflow.workspace import stage

# Number of bars between checkpoints of a series' EMA state.
CHECKPOINT_BARS = 128


def trading_days(bars: DataFrame) -> DataFrame:
    """Return a ``days`` bitmask per symbol and cell, with a bit set for each day of the month that has a bar."""
    day_bit = call_function("shiftleft", lit(1), _day_of_month())
    return bars.groupBy("symbol", CELL_COLUMN).agg(bit_or(day_bit).alias("days"))


def get_bars_on_affected_days(
    history: DataFrame, new_bars: DataFrame, version: str
) -> DataFrame:
    """Return the latest version of every bar for each symbol and UTC date in ``new_bars``."""
    affected_days = new_bars.select(
        "symbol", CELL_COLUMN, _day_of_month().alias("_day")
    ).distinct()
    return get_latest_versions(
        union_by_name(_filter_by_days(history, affected_days), new_bars),
        BAR_KEY,
        version,
    )


def get_surrounding_history(
    history: DataFrame, new_bars: DataFrame, day_masks: DataFrame, num_days: int
) -> DataFrame:
    """Return the history within ``num_days`` trading days of each new bar. Each such day has at least one bar.

    ``day_masks`` is the history's :func:`trading_days`, so neighbouring bars are found across gaps of any length.
    """
    affected_masks = trading_days(new_bars).withColumn("touched", col("days"))
    combined_masks = union_by_name(
        day_masks.join(new_bars.select("symbol").distinct(), "symbol", "left_semi"),
        affected_masks,
    )
    months = combined_masks.groupBy("symbol", CELL_COLUMN).agg(
        *[bit_or(name).alias(name) for name in ("days", "touched")]
    )
    nearby_months = _filter_near_affected_periods(
        months, [CELL_COLUMN], bit_count("days"), col("touched").isNotNull(), num_days
    )
    candidate_days = nearby_months.withColumn("_day", explode_range(0, 30)).where(
        getbit("days", "_day") == 1
    )
    required_days = _filter_near_affected_periods(
        candidate_days,
        [CELL_COLUMN, "_day"],
        lit(1),
        getbit("touched", "_day") == 1,
        num_days,
    )
    return _filter_by_days(
        history,
        shuffle_if_large(
            stage(required_days.select("symbol", CELL_COLUMN, "_day"), "wanted-days")
        ),
    )


def recompute_affected_indicators(
    history: DataFrame,
    new_bars: DataFrame,
    day_masks: DataFrame,
    names: Sequence[str],
    version: str,
) -> DataFrame:
    """Return the bars whose window indicators depend on ``new_bars``, with those indicators recomputed.

    ``history`` and its ``day_masks`` may or may not already include the new bars.
    """
    if set(names) & set(MACD_COLUMNS):
        raise ValueError(
            "exponential means depend on a series' whole history and cannot be revised locally"
        )
    before, after = reach(names)
    context_df = get_surrounding_history(
        history, new_bars, day_masks, before + after
    ).withColumn("_arrived", lit(False))
    bars = union_by_name(context_df, new_bars.withColumn("_arrived", lit(True)))
    affected_flag = Indicator(
        lambda w: F.max("_arrived").over(w.rowsBetween(-before, after)),
        ("_arrived",),
        before,
        after,
    )
    indicators_df = with_indicators(
        bars.withColumn("_version", struct(version, "_arrived")),
        [*names, "_affected"],
        version="_version",
        catalogue={**CATALOGUE, "_affected": affected_flag},
    )
    return indicators_df.where("_affected").drop("_affected", "_arrived", "_version")


def replay_indicators(
    history: DataFrame,
    new_bars: DataFrame,
    latest_bars: DataFrame,
    checkpoints: DataFrame,
    names: Sequence[str],
    version: str,
) -> tuple[DataFrame, DataFrame]:
    """Replay each affected symbol from the last checkpoint before its new bars.

    ``latest_bars`` has each symbol's last bar with its indicators, ``bar_count`` and ``first_ts``. ``checkpoints``
    has the ``ts`` and the EMA ``state`` at every ``bar_count`` that is a multiple of ``CHECKPOINT_BARS``.
    Returns the updates to these two tables, which match a recomputation over the full history.
    """
    window_indicators = [name for name in names if name not in MACD_COLUMNS]
    before, after = reach(window_indicators)
    resume_points = stage(
        _find_resume_checkpoints(new_bars, latest_bars, checkpoints, before),
        "resume-points",
    )
    months = explode_range(
        month_number(coalesce("resume.ts", "first_ts")), month_number("last_ts")
    )
    pruned_history = history.where(
        build_cell_filter(
            resume_points.withColumn("month", months).select(cell_id(col("month")))
        )
    )
    bars = join_group_aggregates(
        union_by_name(pruned_history, new_bars),
        resume_points.select("symbol", "first_ts", "resume"),
        KEYS,
    )
    bars = bars.where(col("resume").isNull() | (col("ts") > col("resume.ts")))
    bars = bars.withColumns(
        {"state": col("resume.state"), "_skipped": zeroifnull("resume.bar_count")}
    )

    numbered = Series.of(bars.drop("resume"), version=version).numbered()
    position_columns = {
        "bar_count": col("_skipped") + col("row_idx") + 1,
        "_recency": col("row_count") - col("row_idx"),
    }
    series = numbered.with_columns(position_columns).drop(
        CELL_COLUMN, version, "_skipped", "row_idx", "row_count"
    )
    is_recent = col("_recency") <= before + 1
    is_checkpoint = col("bar_count") % CHECKPOINT_BARS == 0
    replayed_df = stage(
        with_macd(series, state="state").to_frame().where(is_recent | is_checkpoint),
        "replayed-bars",
    )
    # Window indicators are only needed for the last bar, so compute them over the recent bars alone.
    recent_df = add_indicators(
        Series.of(replayed_df.where(is_recent), before=before, after=after),
        window_indicators,
    ).to_frame()
    latest_updates = recent_df.where(col("_recency") == 1).select(
        *BAR_KEY, "bar_count", "first_ts", "close", *names, "state"
    )
    return latest_updates, replayed_df.where(is_checkpoint).select(
        *BAR_KEY, "bar_count", "state"
    )


def _find_resume_checkpoints(
    new_bars: DataFrame, latest_bars: DataFrame, checkpoints: DataFrame, lookback: int
) -> DataFrame:
    """Find each symbol's latest checkpoint that precedes both its new bars and its last bar's lookback window."""
    series_bounds = latest_bars.select(
        "symbol",
        "first_ts",
        col("ts").alias("last_ts"),
        col("bar_count").alias("length"),
    )
    affected_symbols = (
        new_bars.groupBy("symbol")
        .agg(F.min("ts").alias("arrival"))
        .join(series_bounds, "symbol", "left")
    )
    is_usable = (col("ts") < col("arrival")) & (
        col("bar_count") < col("length") - lookback
    )
    usable_checkpoints = join_group_aggregates(
        checkpoints, affected_symbols, KEYS
    ).where(is_usable)
    resume_points = usable_checkpoints.groupBy("symbol").agg(
        max_by(struct("ts", "bar_count", "state"), "bar_count").alias("resume")
    )
    return affected_symbols.join(resume_points, "symbol", "left").withColumn(
        "first_ts", least("first_ts", "arrival")
    )


def _day_of_month() -> Column:
    return dayofmonth(utc_date("ts")) - 1


def _filter_by_days(history: DataFrame, days: DataFrame) -> DataFrame:
    pruned_history = history.where(build_cell_filter(days)).withColumn(
        "_day", _day_of_month()
    )
    return pruned_history.join(
        days, ["symbol", CELL_COLUMN, "_day"], "left_semi"
    ).select(*history.columns)


def _filter_near_affected_periods(
    periods: DataFrame,
    order: Sequence[str],
    period_days: Column,
    is_affected: Column,
    num_days: int,
) -> DataFrame:
    """Keep periods within ``num_days`` trading days of an affected one. The calendar bounds each window's size."""
    is_near = is_affected
    for name, direction in (("_since_start", asc), ("_until_end", desc)):
        cumulative_window = (
            Window.partitionBy("symbol")
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        periods = periods.withColumn(name, F.sum(period_days).over(cumulative_window))
        periods = periods.withColumn(
            name,
            col(name)
            - period_days
            - F.max(when(is_affected, col(name))).over(cumulative_window),
        )
        is_near |= col(name) < num_days
    return periods.where(is_near).drop("_since_start", "_until_end")

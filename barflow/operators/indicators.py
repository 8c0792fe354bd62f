"""The catalogue of named indicators, and the operator that computes any subset of them in one shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, when

from barflow.functions import windows
from barflow.functions.classes import direction_label
from barflow.functions.numeric import ratio
from barflow.operators.exponential import MACD_COLUMNS, with_macd
from barflow.operators.series import KEYS, ORDER, Series

RSI_BARS = 14
BAND_BARS = 20
BAND_DEVIATIONS = 2
SLOPE_BARS = 3

WindowFunction = Callable[[str, int, WindowSpec], Column]


@dataclass(frozen=True)
class Indicator:
    """Definition of a column computed from ``inputs``, using ``before`` preceding and ``after`` following rows."""

    build: Callable[[WindowSpec], Column]
    inputs: tuple[str, ...]
    before: int = 0
    after: int = 0


def row_indicator(formula: Callable[..., Column], *inputs: str) -> Indicator:
    """Define an indicator computed from columns of the same row."""
    return Indicator(lambda _: formula(*map(col, inputs)), inputs)


def lag_indicator(function: WindowFunction, column: str, periods: int) -> Indicator:
    """Define an indicator that compares a row with the one ``periods`` rows earlier."""
    return Indicator(
        lambda window: function(column, periods, window), (column,), before=periods
    )


def rolling(function: WindowFunction, column: str, window_size: int) -> Indicator:
    """Define an indicator that aggregates the last ``window_size`` rows."""
    return Indicator(
        lambda window: function(column, window_size, window),
        (column,),
        before=window_size - 1,
    )


def _positive_part(value: Column) -> Column:
    return when(value > 0, value).otherwise(0.0)


_BAR_SHAPE = {
    "high_low_ratio": row_indicator(ratio, "high", "low"),
    "open_close_ratio": row_indicator(ratio, "open", "close"),
    "price_position": row_indicator(windows.position_between, "close", "low", "high"),
    "price_range": row_indicator(lambda high, low: high - low, "high", "low"),
    "intraday_change": row_indicator(
        lambda close, open_price: close - open_price, "close", "open"
    ),
    "intraday_frac": row_indicator(ratio, "intraday_change", "open"),
    "intraday_pct": row_indicator(lambda fraction: fraction * 100, "intraday_frac"),
    "range_frac": row_indicator(ratio, "price_range", "close"),
    "high_close_frac": row_indicator(
        lambda high, close: ratio(high - close, close), "high", "close"
    ),
    "close_low_frac": row_indicator(
        lambda close, low: ratio(close - low, close), "close", "low"
    ),
}
BAR_SHAPE_COLUMNS = tuple(_BAR_SHAPE)

_CHANGES = {
    "close_diff": lag_indicator(windows.difference, "close", 1),
    "close_return": lag_indicator(windows.pct_change, "close", 1),
    "volume_change": lag_indicator(windows.pct_change, "volume", 1),
    "up_day": row_indicator(lambda change: windows.flag(change > 0), "close_diff"),
    **{
        f"close_momentum_{k}": lag_indicator(windows.momentum, "close", k)
        for k in (2, 3, 5)
    },
    **{
        f"volume_momentum_{k}": lag_indicator(windows.momentum, "volume", k)
        for k in (1, 2, 3, 5)
    },
    **{
        f"close_return_lag_{k}": lag_indicator(windows.earlier, "close_return", k)
        for k in (1, 2, 3)
    },
    **{
        f"volume_ratio_lag_{k}": lag_indicator(windows.earlier, "volume_ratio", k)
        for k in (1, 2, 3)
    },
}

_AVERAGES = {
    **{f"sma_{n}": rolling(windows.rolling_mean, "close", n) for n in (3, 5, 10, 20)},
    **{
        f"above_sma_{n}": row_indicator(windows.above, "close", f"sma_{n}")
        for n in (3, 5, 10)
    },
    **{
        f"sma_ratio_{n}": row_indicator(ratio, "close", f"sma_{n}") for n in (5, 10, 20)
    },
    **{
        f"sma_slope_{n}": lag_indicator(windows.pct_change, f"sma_{n}", SLOPE_BARS)
        for n in (5, 10, 20)
    },
    **{f"volume_sma_{n}": rolling(windows.rolling_mean, "volume", n) for n in (5, 10)},
    "volume_above_sma_5": row_indicator(
        lambda volume, mean: windows.flag(volume > mean), "volume", "volume_sma_5"
    ),
    "volume_ratio": row_indicator(ratio, "volume", "volume_sma_10"),
}

_VOLATILITY = {
    **{
        f"return_std_{n}": rolling(windows.rolling_std, "close_return", n)
        for n in (5, 10)
    },
    **{
        f"close_std_{n}": rolling(windows.rolling_std, "close", n)
        for n in (5, 10, BAND_BARS)
    },
    "std_ratio": row_indicator(ratio, "close_std_5", "close_std_10"),
    "bb_middle": row_indicator(lambda mean: mean, f"sma_{BAND_BARS}"),
    "bb_upper": row_indicator(
        lambda mean, std: mean + std * BAND_DEVIATIONS,
        "bb_middle",
        f"close_std_{BAND_BARS}",
    ),
    "bb_lower": row_indicator(
        lambda mean, std: mean - std * BAND_DEVIATIONS,
        "bb_middle",
        f"close_std_{BAND_BARS}",
    ),
    "bb_position": row_indicator(
        windows.position_between, "close", "bb_lower", "bb_upper"
    ),
}

_STRENGTH = {
    "gain": row_indicator(_positive_part, "close_diff"),
    "loss": row_indicator(lambda change: _positive_part(-change), "close_diff"),
    "avg_gain": rolling(windows.rolling_mean, "gain", RSI_BARS),
    "avg_loss": rolling(windows.rolling_mean, "loss", RSI_BARS),
    "rsi": row_indicator(windows.strength_index, "avg_gain", "avg_loss"),
}

_TARGETS = {
    "next_close": Indicator(
        lambda window: windows.later("close", 1, window), ("close",), after=1
    ),
    # Avoid "next / close - 1": floating-point error makes a move from 100 to 101 exceed one percent.
    "forward_return": row_indicator(
        lambda next_close, close: ratio(next_close - close, close),
        "next_close",
        "close",
    ),
    "direction_label": row_indicator(direction_label, "forward_return"),
    "up_label": row_indicator(
        lambda next_close, close: (next_close > close).cast("int"),
        "next_close",
        "close",
    ),
}

CATALOGUE: Mapping[str, Indicator] = (
    _BAR_SHAPE | _CHANGES | _AVERAGES | _VOLATILITY | _STRENGTH | _TARGETS
)
FLAG_COLUMNS = (
    "up_day",
    "above_sma_3",
    "above_sma_5",
    "above_sma_10",
    "volume_above_sma_5",
)


def reach(
    names: Iterable[str], catalogue: Mapping[str, Indicator] = CATALOGUE
) -> tuple[int, int]:
    """Return the lookback and lookahead, in rows, required by the named window indicators."""
    before = after = 0
    for indicator in (catalogue[name] for name in names if name in catalogue):
        inputs_before, inputs_after = reach(indicator.inputs, catalogue)
        before = max(before, indicator.before + inputs_before)
        after = max(after, indicator.after + inputs_after)
    return before, after


def build_indicator_series(
    bars: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = KEYS,
    order: Sequence[str] = ORDER,
    *,
    version: str | None = None,
    catalogue: Mapping[str, Indicator] = CATALOGUE,
) -> Series:
    """Build a :class:`Series` from the bars, with the named indicators and their dependencies.

    Pass ``version`` to deduplicate a feed that contains duplicates and corrections. For other window sizes or
    formulas, pass ``catalogue=CATALOGUE | {"sma_50": rolling(windows.rolling_mean, "close", 50)}``.
    """
    before, after = reach(names, catalogue)
    return add_indicators(
        Series.of(bars, keys, order, before=before, after=after, version=version),
        names,
        catalogue,
    )


def add_indicators(
    series: Series, names: Sequence[str], catalogue: Mapping[str, Indicator] = CATALOGUE
) -> Series:
    """Add the named indicators to a series whose block overlap already covers their :func:`reach`."""
    unknown = [
        name
        for name in names
        if name not in (*catalogue, *MACD_COLUMNS, *series.rows.columns)
    ]
    if unknown:
        raise ValueError(f"unknown indicators: {', '.join(unknown)}")
    # EMAs take several passes, so compute them first, while the rows are still narrow.
    if set(names) & set(MACD_COLUMNS):
        series = with_macd(series)
    window = series.window
    for level in _group_by_dependency_level(names, catalogue):
        series = series.with_columns(
            {name: catalogue[name].build(window) for name in level}
        )
    return series


def with_indicators(
    bars: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = KEYS,
    order: Sequence[str] = ORDER,
    *,
    version: str | None = None,
    catalogue: Mapping[str, Indicator] = CATALOGUE,
) -> DataFrame:
    """Add a column to the bars for each named indicator. See :func:`build_indicator_series`."""
    series = build_indicator_series(
        bars, names, keys, order, version=version, catalogue=catalogue
    )
    return series.to_frame().select(*dict.fromkeys([*bars.columns, *names]))


def with_bar_shape(bars: DataFrame) -> DataFrame:
    """Add the indicators that depend only on a bar's own prices. Requires no sort or shuffle."""
    for level in _group_by_dependency_level(BAR_SHAPE_COLUMNS, _BAR_SHAPE):
        bars = bars.withColumns({name: _BAR_SHAPE[name].build(None) for name in level})
    return bars


def _group_by_dependency_level(
    names: Iterable[str], catalogue: Mapping[str, Indicator]
) -> list[list[str]]:
    """Group the indicators in topological order, so that each input is computed once, in an earlier level."""
    depths: dict[str, int] = {}

    def get_depth(name: str) -> int:
        if name in catalogue and name not in depths:
            depths[name] = 1 + max(map(get_depth, catalogue[name].inputs))
        return depths.get(name, 0)

    max_depth = max(map(get_depth, names), default=0)
    return [
        [name for name in depths if depths[name] == level]
        for level in range(1, max_depth + 1)
    ]

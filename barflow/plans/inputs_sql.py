"""DuckDB common table expressions (CTEs) shared by the other ``*_sql`` modules.

They prioritize readability over scalability and use a single window partition per symbol.
"""

from __future__ import annotations

from collections.abc import Iterable

from barflow.operators.features import FeatureSet
from barflow.sources.tables import PRICES

DIRECTION_NAMES = "['Down', 'Sideways', 'Up']"
BY_TIME = "PARTITION BY symbol ORDER BY ts"


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each value and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def utc_date(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def parsed_price(text: str) -> str:
    cleaned = f"trim(regexp_replace({text}, '[$,]', '', 'g'), ' ')"
    is_decimal = f"regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({cleaned} AS DOUBLE)) THEN try_cast({cleaned} AS DOUBLE) END"


def parsed_volume(text: str) -> str:
    cleaned = f"trim(regexp_replace({text}, '[$,]', '', 'g'), ' ')"
    return f"CASE WHEN regexp_full_match({cleaned}, '[0-9]{{1,18}}') THEN try_cast({cleaned} AS BIGINT) END"


def parsed_date(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    date_pattern = r"\d{4}-\d\d-\d\d"
    return rf"""CASE
        WHEN regexp_matches({trimmed}, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trimmed} || ' +00', '%m/%d/%Y %z')
        WHEN regexp_full_match({trimmed}, '{date_pattern}') THEN try_strptime({trimmed} || ' +00', '%Y-%m-%d %z')
        WHEN regexp_full_match({trimmed}, '{date_pattern} \d\d:\d\d:\d\d[+-]\d\d:\d\d')
            THEN try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S%z')
    END"""


def _rolling(aggregate: str, column: str, window_size: int) -> str:
    window = f"OVER ({BY_TIME} ROWS {window_size - 1} PRECEDING)"
    agg_expr = f"{aggregate}({column}) {window}"
    if aggregate == "stddev_samp":
        agg_expr = f"CASE WHEN min({column}) {window} = max({column}) {window} THEN 0 ELSE {agg_expr} END"
    return f"CASE WHEN count({column}) {window} = {window_size} THEN {agg_expr} END"


def feature_rows(feature_set: FeatureSet, *, labelled: bool = True) -> str:
    """Build the ``feature_rows`` CTE: ``indicators`` rows with no nulls in the required columns, plus ``label``."""
    required_columns = (
        feature_set.indicators
        if labelled
        else (*feature_set.features, *feature_set.warm_up)
    )
    source = (
        "indicators JOIN macd_lines USING (symbol, ts)"
        if "macd" in required_columns
        else "indicators"
    )
    return f"""feature_rows AS (
        SELECT *, {feature_set.label} AS label FROM {source} WHERE {format_each("{} IS NOT NULL", required_columns, " AND ")})"""


LATEST_BARS = f"""
    SELECT symbol, ts, {format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", PRICES)}, volume
    FROM {{feed}} QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1"""
BARS = f"bars AS ({LATEST_BARS.format(feed='price_bars')})"

QUOTES = f"""quotes AS (
    SELECT symbol, {parsed_date("date_text")} AS ts, quote_id,
        {", ".join(f"{parsed_price(f'{name}_text')} AS {name}" for name in ("open", "high", "low", "close"))},
        {parsed_volume("volume_text")} AS volume
    FROM raw_quotes WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY quote_id DESC) = 1)"""

INDICATORS = f"""
changes AS (
    SELECT *, row_number() OVER w - 1 AS row_idx,
        high / nullif(low, 0) AS high_low_ratio, open / nullif(close, 0) AS open_close_ratio,
        (close - low) / nullif(high - low, 0) AS price_position,
        high - low AS price_range, close - open AS intraday_change,
        (close - open) / nullif(open, 0) AS intraday_frac, (close - open) / nullif(open, 0) * 100 AS intraday_pct,
        (high - low) / nullif(close, 0) AS range_frac, (high - close) / nullif(close, 0) AS high_close_frac,
        (close - low) / nullif(close, 0) AS close_low_frac,
        close - lag(close) OVER w AS close_diff,
        close / nullif(lag(close) OVER w, 0) - 1 AS close_return,
        volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
        {format_each("close / nullif(lag(close, {0}) OVER w, 0) AS close_momentum_{0}", (2, 3, 5))},
        {format_each("volume / nullif(lag(volume, {0}) OVER w, 0) AS volume_momentum_{0}", (1, 2, 3, 5))},
        coalesce(close > lag(close) OVER w, false)::INT AS up_day,
        lead(close) OVER w AS next_close
    FROM bars WINDOW w AS ({BY_TIME})),
windowed AS (
    SELECT *,
        {", ".join(f"{_rolling('avg', 'close', n)} AS sma_{n}" for n in (3, 5, 10, 20))},
        {", ".join(f"{_rolling('avg', 'volume', n)} AS volume_sma_{n}" for n in (5, 10))},
        {", ".join(f"{_rolling('stddev_samp', 'close', n)} AS close_std_{n}" for n in (5, 10, 20))},
        {", ".join(f"{_rolling('stddev_samp', 'close_return', n)} AS return_std_{n}" for n in (5, 10))},
        {_rolling("avg", "greatest(coalesce(close_diff, 0), 0)", 14)} AS avg_gain,
        {_rolling("avg", "greatest(-coalesce(close_diff, 0), 0)", 14)} AS avg_loss,
        (next_close - close) / nullif(close, 0) AS forward_return
    FROM changes),
indicators AS (
    SELECT *,
        {format_each("coalesce(close - sma_{0} > 1e-9 * abs(sma_{0}), false)::INT AS above_sma_{0}", (3, 5, 10))},
        {format_each("close / nullif(sma_{0}, 0) AS sma_ratio_{0}", (5, 10, 20))},
        {format_each("sma_{0} / nullif(lag(sma_{0}, 3) OVER w, 0) - 1 AS sma_slope_{0}", (5, 10, 20))},
        coalesce(volume > volume_sma_5, false)::INT AS volume_above_sma_5,
        volume / nullif(volume_sma_10, 0) AS volume_ratio,
        {format_each("lag(volume / nullif(volume_sma_10, 0), {0}) OVER w AS volume_ratio_lag_{0}", (1, 2, 3))},
        {format_each("lag(close_return, {0}) OVER w AS close_return_lag_{0}", (1, 2, 3))},
        close_std_5 / nullif(close_std_10, 0) AS std_ratio,
        100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi,
        sma_20 AS bb_middle, sma_20 + 2 * close_std_20 AS bb_upper, sma_20 - 2 * close_std_20 AS bb_lower,
        (close - sma_20 + 2 * close_std_20) / nullif(4 * close_std_20, 0) AS bb_position,
        1 + (forward_return > 0.01::DOUBLE)::INT - (forward_return < -0.01::DOUBLE)::INT AS direction_label,
        (next_close > close)::INT AS up_label
    FROM windowed WINDOW w AS ({BY_TIME}))"""


def _exponential_mean(history: str, span: int) -> str:
    weight = f"pow(1 - 2 / ({span} + 1), len({history}) - i)"
    return (
        f"list_sum([x * {weight} FOR x, i IN {history}]) "
        f"/ list_sum([CASE WHEN x IS NOT NULL THEN {weight} END FOR x, i IN {history}])"
    )


EXPONENTIAL_MEANS = f"""
means AS (
    SELECT symbol, ts, {_exponential_mean("closes", 12)} AS ema_12, {_exponential_mean("closes", 26)} AS ema_26
    FROM (SELECT symbol, ts, list(close) OVER ({BY_TIME}) AS closes FROM bars)),
macd_lines AS (
    SELECT symbol, ts, ema_12, ema_26, ema_12 - ema_26 AS macd, {_exponential_mean("gaps", 9)} AS macd_signal,
        macd - macd_signal AS macd_histogram
    FROM (SELECT *, list(ema_12 - ema_26) OVER ({BY_TIME}) AS gaps FROM means))"""


def histogram(
    source: str, group_key: str, column: str, bins: int, count_alias: str
) -> str:
    """Build a ``SELECT`` that computes an equal-width histogram of ``column`` per ``group_key``."""
    return f"""SELECT * FROM (
        WITH spans AS (
            SELECT {group_key}, min({column}) - (min({column}) = max({column}))::INT * 0.5 AS lo,
                max({column}) + (min({column}) = max({column}))::INT * 0.5 AS hi
            FROM {source} GROUP BY {group_key}),
        counts AS (
            SELECT {group_key}, least(floor(({column} - lo) / (hi - lo) * {bins}), {bins - 1})::INT AS bin, count(*) AS n
            FROM {source} JOIN spans USING ({group_key}) GROUP BY ALL)
        SELECT {group_key}, bin, lo + bin * (hi - lo) / {bins} AS bin_low, lo + (bin + 1) * (hi - lo) / {bins} AS bin_high,
            coalesce(n, 0) AS {count_alias}
        FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM spans) LEFT JOIN counts USING ({group_key}, bin))"""


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either column is constant across the non-null pairs."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter} THEN corr({x}, {y}) END"

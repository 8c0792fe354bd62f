"""DuckDB SQL for the data profiling reports."""

from itertools import combinations, product

from barflow.plans.inputs_sql import (
    BARS,
    BY_TIME,
    DIRECTION_NAMES,
    INDICATORS,
    correlation,
    histogram,
    format_each,
    query,
)
from barflow.sources.tables import BAR_VALUES, MEASUREMENTS, PRICES, SCHEMAS

BAR_FEED_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS total_rows, count({name}) AS present_rows
    FROM price_bars"""
    for position, (name, data_type) in enumerate(SCHEMAS["price_bars"].items(), start=1)
)

SERIES_HEAD_TAIL = query(
    BARS,
    f"""numbered AS (
        SELECT *, row_number() OVER ({BY_TIME}) - 1 AS row_idx, count(*) OVER (PARTITION BY symbol) AS bar_count
        FROM bars)""",
    f"""SELECT symbol, ts, row_idx, bar_count, row_idx < 5 AS in_head, row_idx >= bar_count - 5 AS in_tail,
        {", ".join(BAR_VALUES)}
    FROM numbered WHERE in_head OR in_tail""",
)

MISSING_VALUE_REPORT = format_each(
    """SELECT symbol, '{0}' AS column_name, count(*) AS total_rows,
        count(*) FILTER ({0} IS NULL OR NOT isfinite({0}::DOUBLE)) AS missing_rows,
        100 * missing_rows / total_rows AS missing_pct
    FROM price_bars GROUP BY symbol HAVING missing_rows > 0""",
    BAR_VALUES,
    " UNION ALL ",
)

BAR_COLUMN_STATS = query(
    BARS,
    format_each(
        """SELECT symbol, '{0}' AS column_name, count({0}) AS value_count, avg({0}) AS mean_value,
            stddev_samp({0}) AS std_value, min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value
        FROM bars GROUP BY symbol""",
        BAR_VALUES,
        " UNION ALL ",
    ),
)

SERIES_SUMMARY = query(
    BARS,
    INDICATORS,
    """SELECT symbol, count(*) AS bar_count, min(ts) AS first_ts, max(ts) AS last_ts,
        ((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000)::INT AS span_days,
        count(close_return) AS return_count, avg(close_return) AS return_mean, stddev_samp(close_return) AS return_std
    FROM indicators GROUP BY symbol""",
)

PRICE_CORRELATIONS = query(
    BARS,
    " UNION ALL ".join(
        f"""SELECT symbol, '{a}' AS column_a, '{b}' AS column_b, count({a} + {b}) AS pair_count,
            {correlation(a, b)} AS correlation
        FROM bars GROUP BY symbol"""
        for a, b in combinations(sorted(PRICES), 2)
    ),
)

DIRECTION_DISTRIBUTION = query(
    BARS,
    INDICATORS,
    f"""SELECT symbol, {DIRECTION_NAMES}[code + 1] AS direction, count(*) FILTER (direction_label = code) AS bar_count,
        coalesce(bar_count / nullif(count(direction_label), 0), 0) AS share
    FROM (SELECT *, unnest([0, 1, 2]) AS code FROM indicators) GROUP BY symbol, code""",
)

DIRECTION_BY_TREND = query(
    BARS,
    INDICATORS,
    f"""SELECT symbol, above_sma_5, {DIRECTION_NAMES}[direction_label + 1] AS direction, count(*) AS bar_count,
        count(*) / sum(count(*)) OVER (PARTITION BY symbol, above_sma_5) AS share
    FROM indicators WHERE sma_5 IS NOT NULL AND direction_label IS NOT NULL
    GROUP BY symbol, above_sma_5, direction_label""",
)

_MEASURED = f"""measured AS (
    SELECT flower_id, coalesce(species, -1) AS species, measure, size
    FROM flowers UNPIVOT (size FOR measure IN ({", ".join(MEASUREMENTS)})) WHERE isfinite(size))"""

FLOWER_HISTOGRAMS = query(
    _MEASURED, histogram("measured", "measure", "size", 10, "flower_count")
)

FLOWER_PAIR_DENSITY = query(
    _MEASURED,
    """binned AS (
        SELECT *, CASE WHEN lo = hi THEN 5 ELSE least(floor((size - lo) / (hi - lo) * 10), 9) END::INT AS bin
        FROM (
            SELECT *, min(size) OVER w AS lo, max(size) OVER w AS hi
            FROM measured WINDOW w AS (PARTITION BY measure)))""",
    """SELECT x.measure AS measure_x, y.measure AS measure_y, x.species, x.bin AS bin_x, y.bin AS bin_y,
        count(*) AS flower_count
    FROM binned x JOIN binned y ON x.flower_id = y.flower_id AND x.measure < y.measure GROUP BY ALL""",
)

FLOWER_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, {correlation(a, b)} AS correlation
    FROM flowers WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in product(MEASUREMENTS, repeat=2)
)

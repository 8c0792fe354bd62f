"""DuckDB SQL for the training tables and their reports."""

from itertools import product

from barflow.operators.features import (
    BASIC,
    EXTENDED,
    FEATURE_SETS,
    INTRADAY,
    MOMENTUM,
    FeatureSet,
)
from barflow.plans.inputs_sql import (
    BARS,
    EXPONENTIAL_MEANS,
    INDICATORS,
    LATEST_BARS,
    correlation,
    feature_rows,
    format_each,
    query,
    utc_date,
)


def _training_table_query(feature_set: FeatureSet, bars_cte: str = BARS) -> str:
    select_sql = (
        f"SELECT symbol, ts, {', '.join(feature_set.features)}, label FROM feature_rows"
    )
    return query(
        bars_cte, INDICATORS, EXPONENTIAL_MEANS, feature_rows(feature_set), select_sql
    )


BASIC_FEATURES = _training_table_query(BASIC)
EXTENDED_FEATURES = _training_table_query(EXTENDED)
INTRADAY_FEATURES = _training_table_query(INTRADAY)
MOMENTUM_FEATURES = _training_table_query(MOMENTUM)

FEATURE_ROW_LOSS = query(
    BARS,
    INDICATORS,
    EXPONENTIAL_MEANS,
    "computed AS MATERIALIZED (SELECT * FROM indicators JOIN macd_lines USING (symbol, ts))",
    " UNION ALL ".join(
        f"""SELECT symbol, '{feature_set.name}' AS feature_set, count(*) AS bar_count,
            count(*) FILTER ({format_each("{} IS NOT NULL", feature_set.indicators, " AND ")}) AS kept_rows,
            bar_count - kept_rows AS lost_rows
        FROM computed GROUP BY symbol""" for feature_set in FEATURE_SETS
    ),
)

FEATURE_CORRELATIONS = query(
    f"training AS MATERIALIZED ({INTRADAY_FEATURES})",
    " UNION ALL ".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {correlation(a, b)} AS correlation FROM training"
        for a, b in product(INTRADAY.features, repeat=2)
    ),
)

_DATE_SPLIT = f"""dated AS (
    SELECT *, CASE WHEN day_no <= max(day_no) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, dense_rank() OVER (ORDER BY {utc_date("ts")}) AS day_no FROM feature_rows))"""

_STANDARDIZED = """({0} - avg({0}) FILTER (split = 'train') OVER ()) / CASE
    WHEN stddev_pop({0}) FILTER (split = 'train') OVER () < 1e-9 THEN 1
    ELSE stddev_pop({0}) FILTER (split = 'train') OVER () END"""

STANDARDIZED_FEATURES = query(
    BARS,
    INDICATORS,
    feature_rows(INTRADAY),
    _DATE_SPLIT,
    f"""SELECT symbol, ts, split,
        CASE WHEN bool_or(split = 'train') OVER () THEN [{format_each(_STANDARDIZED, INTRADAY.features)}] END AS features,
        label
    FROM dated""",
)

BALANCED_CLASS_WEIGHTS = query(
    BARS,
    INDICATORS,
    feature_rows(BASIC),
    _DATE_SPLIT,
    """SELECT label, count(*) AS class_rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM dated WHERE split = 'train' GROUP BY label""",
)

_EARLIER_FEED = f"""(
    SELECT * FROM price_bars
    WHERE {utc_date("received_at")} < (SELECT date_trunc('month', {utc_date("max(ts)")}) FROM price_bars))"""
_VALUES = (*INTRADAY.features, "label")

FEATURE_TABLE_CHANGES = query(
    f"earlier AS ({_training_table_query(INTRADAY, f'bars AS ({LATEST_BARS.format(feed=_EARLIER_FEED)})')})",
    f"later AS ({INTRADAY_FEATURES})",
    f"""SELECT symbol, ts,
        CASE WHEN earlier.ts IS NULL THEN 'inserted' WHEN later.ts IS NULL THEN 'deleted' ELSE 'updated' END AS change,
        {format_each("later.{}", _VALUES)}
    FROM earlier FULL JOIN later USING (symbol, ts)
    WHERE change <> 'updated' OR {format_each("abs(later.{0} - earlier.{0}) > 1e-9", _VALUES, " OR ")}""",
)

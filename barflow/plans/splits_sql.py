"""DuckDB SQL for the deterministic splits and folds."""

from barflow.plans.inputs_sql import BARS, BY_TIME, INDICATORS, format_each, query
from barflow.sources.tables import QUOTE_VALUES

_NUMBERED = f"""{BARS},
numbered AS (
    SELECT symbol, ts, row_number() OVER ({BY_TIME}) - 1 AS row_idx, count(*) OVER (PARTITION BY symbol) AS n
    FROM bars WHERE {format_each("{} IS NOT NULL", QUOTE_VALUES, " AND ")}),
lengths AS (SELECT DISTINCT symbol, n FROM numbered)"""

_FOLD_MEMBERS = """SELECT symbol, fold::INT AS fold, ts, row_idx,
        CASE WHEN row_idx < test_start THEN 'train' ELSE 'test' END AS split
    FROM numbered JOIN folds USING (symbol) WHERE row_idx >= train_start AND row_idx < test_end"""

TIME_SPLIT = query(
    _NUMBERED,
    """SELECT symbol, ts, row_idx,
        CASE WHEN row_idx < n * 4 // 5 * 4 // 5 THEN 'train' WHEN row_idx < n * 4 // 5 THEN 'validation'
            ELSE 'test' END AS split
    FROM numbered""",
)

TIME_SERIES_FOLDS = query(
    _NUMBERED,
    """folds AS (
        SELECT symbol, fold, 0 AS train_start, n - (6 - fold) * (n // 6) AS test_start, test_start + n // 6 AS test_end
        FROM (SELECT *, unnest(range(1, 6)) AS fold FROM lengths WHERE n >= 6))""",
    _FOLD_MEMBERS,
)

ROLLING_FOLDS = query(
    _NUMBERED,
    """folds AS (
        SELECT symbol, (i - 252) // 63 + 1 AS fold, i - 252 AS train_start, i AS test_start, i + 63 AS test_end
        FROM (SELECT *, unnest(range(252, n - 62, 63)) AS i FROM lengths))""",
    _FOLD_MEMBERS,
)

EXPANDING_FOLDS = query(
    _NUMBERED,
    """SELECT symbol, (i // 100 - 4)::INT AS fold,
        count(*) FILTER (row_idx < i) AS train_rows, count(*) FILTER (row_idx >= i) AS test_rows,
        min(ts) AS train_first_ts, max(ts) FILTER (row_idx < i) AS train_last_ts,
        min(ts) FILTER (row_idx >= i) AS test_first_ts, max(ts) AS test_last_ts
    FROM numbered JOIN (SELECT symbol, unnest(range(500, n - 99, 100)) AS i FROM lengths) USING (symbol)
    WHERE row_idx < i + 100 GROUP BY symbol, i""",
)

STRATIFIED_FOLDS = query(
    BARS,
    INDICATORS,
    """ordered AS (
        SELECT symbol, ts, up_label AS label, row_number() OVER (ORDER BY ts, symbol) AS place,
            row_number() OVER (PARTITION BY up_label ORDER BY ts, symbol) AS place_in_label
        FROM indicators WHERE up_label IS NOT NULL),
    dealt AS (
        SELECT label, (row_number() OVER (ORDER BY first_place, place) - 1) % 5 + 1 AS fold
        FROM (SELECT *, min(place) OVER (PARTITION BY label) AS first_place FROM ordered)),
    quotas AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place_in_label FROM dealt)""",
    "SELECT symbol, ts, label, fold::INT AS fold FROM ordered JOIN quotas USING (label, place_in_label)",
)

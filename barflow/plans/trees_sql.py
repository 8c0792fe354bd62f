"""DuckDB SQL for the queries that score data with the saved decision tree."""

from barflow.operators.features import BASIC
from barflow.plans.inputs_sql import (
    BARS,
    DIRECTION_NAMES,
    INDICATORS,
    feature_rows,
    format_each,
    query,
    utc_date,
)

_SPLIT_FEATURE_VALUE = f"CASE here.feature {format_each("WHEN '{0}' THEN {0}::DOUBLE", BASIC.features, ' ')} END"

SCORED = f"""{INDICATORS}, {feature_rows(BASIC, labelled=False)},
visits AS (
    SELECT symbol, ts, 'T' AS node FROM feature_rows
    UNION ALL
    SELECT symbol, ts, child.node
    FROM visits JOIN feature_rows USING (symbol, ts) JOIN saved_tree here USING (node)
    JOIN saved_tree child
        ON child.node = here.node
            || CASE WHEN {_SPLIT_FEATURE_VALUE} <= here.threshold THEN 'L' WHEN {_SPLIT_FEATURE_VALUE} > here.threshold THEN 'R' END),
scored AS (
    SELECT symbol, ts, close, label, node, prob_down, prob_sideways, prob_up,
        greatest(prob_down, prob_sideways, prob_up) AS confidence,
        (list_position([prob_down, prob_sideways, prob_up], confidence) - 1)::INT AS predicted,
        {DIRECTION_NAMES}[predicted + 1] AS predicted_direction
    FROM (SELECT symbol, ts, arg_max(node, length(node)) AS node FROM visits GROUP BY ALL)
    JOIN feature_rows USING (symbol, ts) JOIN saved_tree USING (node)),
latest_scored AS (SELECT * FROM scored QUALIFY ts = max(ts) OVER (PARTITION BY symbol))"""

SCORE_SAVED_TREE = query(
    BARS,
    SCORED,
    "SELECT symbol, ts, label, node, predicted, prob_down, prob_sideways, prob_up, confidence FROM scored",
)

RECENT_PREDICTIONS = query(
    BARS,
    SCORED,
    f"""SELECT symbol, ts, (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC))::INT AS recency, close,
        predicted_direction, {DIRECTION_NAMES}[label + 1] AS actual_direction,
        {format_each("round_even({0}, 3) AS {0}", ("prob_down", "prob_sideways", "prob_up"))}
    FROM scored WHERE label IS NOT NULL QUALIFY recency <= 5 AND count(*) OVER (PARTITION BY symbol) >= 5""",
)

DIRECTION_FORECAST = query(
    BARS,
    SCORED,
    f"""SELECT symbol, days_ahead, ts AS as_of_ts, {utc_date("ts")} + days_ahead AS forecast_date,
        predicted_direction, prob_down, prob_sideways, prob_up
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS days_ahead FROM latest_scored)""",
)

TREE_FEATURE_IMPORTANCE = query(
    BARS,
    SCORED,
    f"""class_weights AS (
        SELECT node, label, count(*) / any_value(class_rows) AS weight
        FROM visits JOIN feature_rows USING (symbol, ts)
        JOIN (SELECT label, count(*) AS class_rows FROM feature_rows GROUP BY label) USING (label)
        GROUP BY ALL),
    impurities AS (
        SELECT node, sum(weight) - sum(weight * weight) / sum(weight) AS impurity FROM class_weights GROUP BY node),
    gains AS (
        SELECT feature, round(sum(own.impurity - coalesce(l.impurity, 0) - coalesce(r.impurity, 0)), 12) AS gain
        FROM saved_tree JOIN impurities own USING (node)
        LEFT JOIN impurities l ON l.node = own.node || 'L' LEFT JOIN impurities r ON r.node = own.node || 'R'
        WHERE threshold IS NOT NULL GROUP BY feature),
    shares AS (
        SELECT feature, coalesce(gain / nullif(sum(gain) OVER (), 0), 0) AS importance
        FROM (SELECT unnest({list(BASIC.features)}) AS feature) LEFT JOIN gains USING (feature))""",
    """SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS importance_rank
    FROM shares QUALIFY importance_rank <= 10""",
)

"""DuckDB SQL for the streaming jobs' output tables after all input rows have been processed."""

from barflow.operators.features import INTRADAY
from barflow.plans.evaluation_sql import PREDICTIONS
from barflow.plans.inputs_sql import (
    BARS,
    EXPONENTIAL_MEANS,
    INDICATORS,
    QUOTES,
    feature_rows,
    query,
    utc_date,
)
from barflow.plans.networks_sql import network_outputs

UPSERTED_QUOTES = query(QUOTES, "SELECT * FROM quotes")

DAILY_BARS = query(
    BARS,
    f"""SELECT symbol, {utc_date("ts")} AS trade_date, first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open,
        max(high) AS high, min(low) AS low, last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
        sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM bars GROUP BY symbol, trade_date""",
)

LATEST_INDICATORS = query(
    BARS,
    INDICATORS,
    EXPONENTIAL_MEANS,
    """SELECT symbol, ts, row_idx + 1 AS bar_count, close, sma_20, return_std_10, rsi, bb_position, macd, macd_signal
    FROM indicators JOIN macd_lines USING (symbol, ts) QUALIFY ts = max(ts) OVER (PARTITION BY symbol)""",
)

UP_SCORES = query(
    BARS,
    INDICATORS,
    feature_rows(INTRADAY, labelled=False),
    network_outputs("feature_rows", "symbol, ts", INTRADAY.features, ["logistic"]),
    "SELECT symbol, ts, units[1] AS score, (score > 0.5)::INT AS predicted FROM outputs",
)

MONTHLY_ACCURACY = query(
    PREDICTIONS,
    f"""SELECT model, date_trunc('month', {utc_date("ts")})::DATE AS month_start, count(*) AS scored_rows,
        avg(hit) AS accuracy, count(*) FILTER (confidence > 0.6::DOUBLE) AS confident_rows,
        coalesce(avg(hit) FILTER (confidence > 0.6::DOUBLE), 0) AS confident_accuracy
    FROM calls GROUP BY model, month_start""",
)

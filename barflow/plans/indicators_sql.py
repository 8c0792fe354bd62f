"""DuckDB SQL for the indicator and label queries."""

from barflow.operators.indicators import BAR_SHAPE_COLUMNS
from barflow.plans.indicators import (
    AVERAGE_COLUMNS,
    BAND_COLUMNS,
    RETURN_COLUMNS,
    STRENGTH_COLUMNS,
    VOLATILITY_COLUMNS,
)
from barflow.plans.inputs_sql import (
    BARS,
    DIRECTION_NAMES,
    EXPONENTIAL_MEANS,
    INDICATORS,
    query,
)


def _indicator_query(*columns: str) -> str:
    return query(
        BARS, INDICATORS, f"SELECT symbol, ts, {', '.join(columns)} FROM indicators"
    )


BAR_SHAPE_RATIOS = _indicator_query(*BAR_SHAPE_COLUMNS)
RETURNS_AND_MOMENTUM = _indicator_query("row_idx", *RETURN_COLUMNS)
MOVING_AVERAGES = _indicator_query(*AVERAGE_COLUMNS)
ROLLING_VOLATILITY = _indicator_query(*VOLATILITY_COLUMNS)
RELATIVE_STRENGTH = _indicator_query(*STRENGTH_COLUMNS)
BOLLINGER_BANDS = _indicator_query(*BAND_COLUMNS)
MACD_LINES = query(BARS, EXPONENTIAL_MEANS, "SELECT * FROM macd_lines")
NEXT_BAR_LABELS = _indicator_query(
    "next_close",
    "forward_return",
    "direction_label AS label",
    f"{DIRECTION_NAMES}[direction_label + 1] AS direction",
    "up_label",
)

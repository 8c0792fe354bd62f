"""Technical indicators computed over a trailing window of rows.

``window`` orders the rows of one series. Offsets count rows, not days. Nulls are never filled or skipped,
and a rolling aggregate is null unless its frame is complete and contains no nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lag, lead, stddev_samp, when

from barflow.functions.numeric import ColumnOrName, as_column, ratio

# Floating-point error can put the mean just below a constant price; this tolerance avoids flagging flat series.
ROUNDING_MARGIN = 1e-9


def earlier(column: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the value ``periods`` rows before the current row (lag)."""
    return lag(column, periods).over(window)


def later(column: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the value ``periods`` rows after the current row (lead)."""
    return lead(column, periods).over(window)


def difference(column: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the current value minus the value ``periods`` rows earlier."""
    return as_column(column) - earlier(column, periods, window)


def momentum(column: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the current value divided by the value ``periods`` rows earlier."""
    return ratio(column, earlier(column, periods, window))


def pct_change(column: ColumnOrName, periods: int, window: WindowSpec) -> Column:
    """Return the fractional change from the value ``periods`` rows earlier."""
    return momentum(column, periods, window) - 1


def rolling_mean(column: ColumnOrName, size: int, window: WindowSpec) -> Column:
    """Return the simple moving average of the last ``size`` rows."""
    return _over_full_frame(avg(column), column, size, window)


def rolling_std(column: ColumnOrName, size: int, window: WindowSpec) -> Column:
    """Return the sample standard deviation of the last ``size`` rows, which is exactly 0 for constant values."""
    return _over_full_frame(stddev_samp(column), column, size, window)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null (for example, during warm-up)."""
    return when(condition, 1).otherwise(0)


def above(
    column: ColumnOrName, level: ColumnOrName, margin: float = ROUNDING_MARGIN
) -> Column:
    """Flag values that exceed ``level`` by more than the relative tolerance ``margin``."""
    return flag(as_column(column) - as_column(level) > F.abs(level) * margin)


def strength_index(mean_gain: ColumnOrName, mean_loss: ColumnOrName) -> Column:
    """Return the relative strength index (RSI): 100 with no losses, 0 with no gains, null if both are zero."""
    gain = as_column(mean_gain)
    return ratio(gain, gain + as_column(mean_loss)) * 100


def position_between(
    column: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Min-max scale a value so that ``low`` maps to 0 and ``high`` to 1, without clipping."""
    return ratio(as_column(column) - as_column(low), as_column(high) - as_column(low))


def _over_full_frame(
    agg_expr: Column, column: ColumnOrName, size: int, window: WindowSpec
) -> Column:
    frame = window.rowsBetween(1 - size, 0)
    return when(count(column).over(frame) == size, agg_expr.over(frame))

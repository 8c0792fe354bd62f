"""Numeric column expressions that return null instead of NaN, infinity or an error."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    log,
    nullifzero,
    pmod,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Coefficients of Acklam's rational approximation of the normal quantile, highest power first.
_CENTRAL_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRAL_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return when(F.abs(value) < math.inf, value)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all the named columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def ratio(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning null on division by zero."""
    return try_divide(numerator, divisor)


def rate(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning 0 on division by zero, as is usual for precision, recall and proportions."""
    return coalesce(try_divide(numerator, divisor), lit(0.0))


def floor_div(dividend: Column | int, divisor: Column | int) -> Column:
    """Floor-divide two integers, returning null on division by zero. Exact over the bigint range."""
    dividend = lit(dividend)
    divisor = (
        nullifzero(divisor) if isinstance(divisor, Column) else lit(divisor or None)
    )
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def bin_range(column: ColumnOrName) -> Column:
    """Aggregate a column to its ``(low, high)`` histogram range, padded by 0.5 on each side if it is constant."""
    low, high = F.min(column), F.max(column)
    margin = when(low == high, 0.5).otherwise(0.0)
    return struct((low - margin).alias("low"), (high + margin).alias("high"))


def equal_width_bin(column: ColumnOrName, bounds: Column, num_bins: int) -> Column:
    """Return the 0-based bin index of a value within ``bounds``. The last bin includes its upper edge."""
    index = floor(
        ratio(as_column(column) - bounds["low"], bounds["high"] - bounds["low"])
        * num_bins
    )
    return when(index >= num_bins, num_bins - 1).otherwise(index).cast("int")


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile of a probability in (0, 1), with a relative error below 1.2e-9."""
    p = as_column(probability)
    offset = p - 0.5
    offset_sq = offset * offset
    central = (
        offset
        * _polynomial(_CENTRAL_NUMERATOR, offset_sq)
        / _polynomial(_CENTRAL_DENOMINATOR, offset_sq)
    )
    tail_prob = least(p, 1 - p)
    q = sqrt(-2 * log(tail_prob))
    lower_tail = _polynomial(_TAIL_NUMERATOR, q) / _polynomial(_TAIL_DENOMINATOR, q)
    return when(tail_prob >= _TAIL_PROBABILITY, central).otherwise(
        -signum(offset) * lower_tail
    )


def _polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)

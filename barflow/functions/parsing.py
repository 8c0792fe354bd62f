"""Strict parsers for text in downloaded quote files. Values in an unsupported format become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from barflow.functions.numeric import ColumnOrName, as_column, finite_or_null

# Supported number and date formats.
PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
PLAIN_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
UNSIGNED_INTEGER = r"\A[0-9]{1,18}\z"
MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_INSTANT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"

_CSV_LINE_END = r"\r?\n"
_CSV_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_BYTE_ORDER_MARK = "\\A\ufeff"


def parse_money(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse a price such as `` $1,234.50`` as a double. With ``strict``, malformed text fails the query."""
    cleaned = _strip_currency_formatting(text)
    value = finite_or_null(
        when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double"))
    )
    if not strict:
        return value
    parse_error = raise_error(concat(lit("not a price: "), as_column(text)))
    return when(~is_blank(text), coalesce(value, parse_error))


def parse_volume(text: ColumnOrName) -> Column:
    """Parse a volume such as ``1,204,311`` as a bigint."""
    cleaned = _strip_currency_formatting(text)
    return when(cleaned.rlike(UNSIGNED_INTEGER), cleaned.try_cast("long"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """The instant named by ``3/7/2022`` or ``2022-03-07`` (midnight UTC), or ``2022-03-06 19:00:00-05:00``."""
    trimmed = trim(text)
    midnight = " 00:00:00+00:00"
    with_offset = (
        when(
            trimmed.rlike(MONTH_FIRST_DATE),
            regexp_replace(trimmed, MONTH_FIRST_DATE, "$3-$1-$2" + midnight),
        )
        .when(trimmed.rlike(ISO_DATE), concat(trimmed, lit(midnight)))
        .when(trimmed.rlike(ISO_INSTANT), trimmed)
    )
    return with_offset.try_cast("timestamp")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def csv_lines(content: ColumnOrName) -> Column:
    """Split file content into non-empty lines, stripping any leading byte-order mark."""
    text = regexp_replace(coalesce(content, lit("")), _BYTE_ORDER_MARK, "")
    return array_remove(split(text, _CSV_LINE_END), "")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields. Unlike ``from_csv``, this needs no schema and preserves the field count."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_QUOTED}|[^,]*+),"), 1
    )
    return when(
        as_column(line).contains('"'), transform(raw_fields, _unquote)
    ).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_CSV_QUOTED}\z"), unquoted).otherwise(field)


def _strip_currency_formatting(text: ColumnOrName) -> Column:
    return trim(replace(replace(text, lit("$")), lit(",")))

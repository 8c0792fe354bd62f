"""Clean raw records into typed bars, deduplicated by symbol and timestamp, with invalid values set to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from barflow.functions.numeric import finite_or_null, quoted_col
from barflow.functions.parsing import (
    is_blank,
    parse_money,
    parse_timestamp,
    parse_volume,
)
from barflow.operators.frames import (
    alias_columns,
    pushdown_barrier,
    explode_records,
    record,
)
from barflow.operators.series import get_latest_versions
from barflow.sources.tables import (
    BAR_KEY,
    BAR_VALUES,
    PRICES,
    QUOTE_VALUES,
    SCHEMAS,
    require_columns,
)

# Vendor column names for the closing price, in order of preference.
CLOSE_NAMES = ("Close/Last", "Close", "close")
# Vendor column names for the remaining bar columns.
REQUIRED_NAMES = {
    "ts": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "volume": "Volume",
}
OPTIONAL_NAMES = {"adj_close": "Adj Close"}

_TEXT_COLUMNS = {"ts": "date_text", **{name: f"{name}_text" for name in QUOTE_VALUES}}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names. Raise ValueError if the resulting names contain duplicates."""
    names = [name.strip() for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"repeated column names: {', '.join(duplicates)}")
    return df.toDF(*names)


def resolve_column(df: DataFrame, candidates: Sequence[str] = CLOSE_NAMES) -> str:
    """Return the first name in ``candidates`` that is a column of ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"none of the columns {', '.join(candidates)} is present")


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: finite_or_null(name) for name in columns})


def parse_field(name: str, text: Column) -> Column:
    """Parse ``text`` with the parser for the bar column ``name``."""
    return {"ts": parse_timestamp, "volume": parse_volume}.get(name, parse_money)(text)


def parse_bars(df: DataFrame, symbol: Column) -> DataFrame:
    """Convert quotes with vendor column names to bars, dropping rows with an invalid date.

    String and date columns are parsed; other columns are cast to the bar schema.
    """
    df = normalize_columns(df)
    require_columns(df, REQUIRED_NAMES.values(), "the quote table")
    source_names = {**REQUIRED_NAMES, **OPTIONAL_NAMES, "close": resolve_column(df)}
    dtypes = dict(df.dtypes)

    def parse_column(column: str) -> Column:
        dtype = dtypes.get(source_names[column])
        value = quoted_col(source_names[column]) if dtype else lit(None)
        if dtype in ("string", "date"):
            return parse_field(column, value.cast("string"))
        value = value.try_cast(SCHEMAS["price_bars"][column])
        return finite_or_null(value) if column in PRICES else value

    bars_df = df.select(
        symbol.alias("symbol"),
        *[parse_column(column).alias(column) for column in ("ts", *BAR_VALUES)],
    )
    return bars_df.where(col("ts").isNotNull())


def get_bar_versions(price_bars: DataFrame) -> DataFrame:
    """Return all versions of each bar, identified by ``bar_id``, with non-finite prices set to null."""
    return nullify_non_finite(price_bars, PRICES).select(
        *BAR_KEY, "bar_id", *BAR_VALUES
    )


def get_current_bars(price_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar."""
    return get_latest_versions(get_bar_versions(price_bars), BAR_KEY, "bar_id").drop(
        "bar_id"
    )


def get_quote_versions(raw_quotes: DataFrame) -> DataFrame:
    """Parse each quote with a valid date into a typed bar, identified by ``quote_id``."""
    parsed = {
        name: parse_field(name, col(text_col))
        for name, text_col in _TEXT_COLUMNS.items()
    }
    typed_df = raw_quotes.select(
        "symbol",
        "quote_id",
        *alias_columns(parsed | {"ts": pushdown_barrier(parsed["ts"])}),
    )
    return typed_df.where(col("ts").isNotNull()).select(
        *BAR_KEY, "quote_id", *QUOTE_VALUES
    )


def get_current_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each symbol and timestamp, regardless of the source date format."""
    return get_latest_versions(
        get_quote_versions(raw_quotes), BAR_KEY, "quote_id"
    ).drop("quote_id")


def undated_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the distinct quotes rejected during cleaning because their date is missing or invalid."""
    return raw_quotes.where(parse_timestamp("date_text").isNull()).distinct()


def find_parse_failures(raw_quotes: DataFrame) -> DataFrame:
    """Return one row per quote and text field that fails to parse, with the reason: missing or malformed."""
    fields = explode_records(
        record(
            field=text_col,
            raw_text=col(text_col),
            failed=parse_field(name, col(text_col)).isNull(),
        )
        for name, text_col in _TEXT_COLUMNS.items()
    )
    failures_df = raw_quotes.select("quote_id", "symbol", fields).where("failed")
    reason = when(is_blank("raw_text"), "missing").otherwise("malformed")
    return failures_df.select(
        "quote_id", "field", "symbol", "raw_text", reason.alias("reason")
    ).distinct()

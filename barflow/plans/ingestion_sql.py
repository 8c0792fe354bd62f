"""DuckDB SQL for the loading, cleaning and merging queries."""

from barflow.plans.inputs_sql import (
    BARS,
    LATEST_BARS,
    QUOTES,
    format_each,
    parsed_date,
    parsed_price,
    parsed_volume,
    query,
)
from barflow.plans.trees_sql import SCORED

CLEAN_QUOTES = query(QUOTES, "SELECT * EXCLUDE (quote_id) FROM quotes")

_PARSERS = {
    "date_text": parsed_date,
    **dict.fromkeys(("open_text", "high_text", "low_text", "close_text"), parsed_price),
    "volume_text": parsed_volume,
}
QUOTE_PARSE_FAILURES = " UNION ".join(
    f"""SELECT quote_id, '{field}' AS field, symbol, {field} AS raw_text,
        CASE WHEN coalesce(trim({field}, ' '), '') = '' THEN 'missing' ELSE 'malformed' END AS reason
    FROM raw_quotes WHERE ({parse(field)}) IS NULL"""
    for field, parse in _PARSERS.items()
)


def _split_csv_line(line: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    return f"""[
        CASE WHEN regexp_full_match(f, '{quoted_pattern}') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '({quoted_pattern}|[^,]*),', 1)]"""


def _get_field(name: str) -> str:
    return f"fields[list_position(header, {name})]"


_FILES = rf"""
split_files AS (
    SELECT file_id, symbol,
        [l FOR l IN regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n')
            IF l <> ''] AS lines
    FROM quote_files),
headed_files AS (SELECT *, [trim(name, ' ') FOR name IN {_split_csv_line("lines[1]")}] AS header FROM split_files),
files AS (
    SELECT *, [name FOR name IN ['Close/Last', 'Close', 'close'] IF list_contains(header, name)][1] AS close_column,
        CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN list_unique(header) < len(header) THEN 'repeated_name'
            WHEN NOT list_has_any(header, ['Close/Last', 'Close', 'close']) THEN 'no_close'
            WHEN NOT list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Volume']) THEN 'missing_column'
            ELSE 'ok' END AS status
    FROM headed_files),
data_lines AS (
    SELECT *, {_split_csv_line("line")} AS fields
    FROM (
        SELECT file_id, symbol, header, close_column, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM files WHERE status = 'ok')
    WHERE line_no > 1),
accepted AS (
    SELECT *, {parsed_date(_get_field("'Date'"))} AS ts
    FROM data_lines WHERE len(fields) = len(header) AND ts IS NOT NULL)"""

QUOTE_FILE_AUDIT = query(
    _FILES,
    """SELECT file_id, symbol, status, close_column, coalesce(len(header), 0)::INT AS column_count,
        greatest(len(lines) - 1, 0) AS data_lines,
        CASE WHEN status = 'ok' THEN len(lines) - 1 - coalesce(good_lines, 0) END AS rejected_lines
    FROM files LEFT JOIN (SELECT file_id, count(*) AS good_lines FROM accepted GROUP BY file_id) USING (file_id)""",
)

INGEST_QUOTE_FILES = query(
    _FILES,
    f"""SELECT symbol, ts, {parsed_price(_get_field("'Open'"))} AS open, {parsed_price(_get_field("'High'"))} AS high,
        {parsed_price(_get_field("'Low'"))} AS low, {parsed_price(_get_field("close_column"))} AS close,
        {parsed_price(_get_field("'Adj Close'"))} AS adj_close, {parsed_volume(_get_field("'Volume'"))} AS volume
    FROM accepted QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_id DESC, line_no DESC) = 1""",
)

EXPORT_BARS_CSV = query(BARS, "SELECT * FROM bars")

_MERGED = f"""stored AS ({LATEST_BARS.format(feed="price_bars")}), {QUOTES},
bars AS (
    SELECT symbol, ts, {format_each("coalesce(q.{0}, s.{0}) AS {0}", ("open", "high", "low", "close"))},
        s.adj_close, coalesce(q.volume, s.volume) AS volume,
        CASE WHEN q.ts IS NULL THEN 'bars' WHEN s.ts IS NULL THEN 'quotes' ELSE 'both' END AS origin
    FROM stored s FULL JOIN quotes q USING (symbol, ts))"""

MERGE_QUOTES_INTO_BARS = query(_MERGED, "SELECT * FROM bars")

NIGHTLY_SIGNALS = query(
    _MERGED,
    SCORED,
    """SELECT symbol, bar_count, last_ts, ts AS as_of_ts, close, predicted_direction, confidence
    FROM (SELECT symbol, count(*) AS bar_count, max(ts) AS last_ts FROM bars GROUP BY symbol)
    LEFT JOIN latest_scored USING (symbol)""",
)

SUBSCRIBER_PROFILE = query(
    """cells AS (
        SELECT column_name, nullif(trim(cell, ' '), '') AS cell
        FROM subscribers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
    positions AS (SELECT column_name, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE subscribers))""",
    """SELECT column_name, column_no,
        CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(cells.column_name) AS total_rows, count(cell) AS present_rows
    FROM positions LEFT JOIN cells USING (column_name) GROUP BY ALL""",
)

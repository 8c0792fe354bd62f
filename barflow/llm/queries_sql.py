"""DuckDB SQL for the corpus queries that can be expressed in SQL. Written for readability rather than speed."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL_TEMPLATE.format("text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF len({_WORDS_SQL_TEMPLATE.format("line")}) > 0] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER following AS second, lead(word, 2) OVER following AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW following AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
),
signals AS (
    SELECT doc_id, text, words, lines, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed
            OR 10 * n_symbols > n_words
            OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
            OR 2 * n_dup_lines > len(lines)
            OR 5 * len(regexp_extract_all(text, '\p{{Lu}}')) > 2 * word_chars
            OR 10 * len([w FOR w IN words IF NOT regexp_matches(w, '\p{{L}}')]) > 3 * n_words
            OR 10 * len([l FOR l IN lines IF regexp_matches(l, '^[ \t]*[-•‣◦▪] ')]) > 9 * len(lines)
            OR 10 * len([l FOR l IN lines IF regexp_matches(l, '(…|\.\.\.)[ \t\r]*$')]) > 3 * len(lines) + 10
            OR contains({_LOWER_SQL_TEMPLATE.format("text")}, 'lorem ipsum')) AS kept
FROM signals
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, text, {_WORDS_SQL_TEMPLATE.format(_LOWER_SQL_TEMPLATE.format("text"))} AS words FROM documents),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places QUALIFY place <= greatest(n - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       CASE WHEN size > 0 THEN min(doc_id) OVER (PARTITION BY text) ELSE doc_id END AS representative
FROM texts
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, {_LOWER_SQL_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

"""Heuristic quality filters applied as a short-circuiting cascade, using only column expressions.

Each rule's cost and rejection rate are measured on a sample. Rules then run in descending order of rejections
per unit cost, and evaluation stops at the first rule that rejects a document. Rule order affects the cost and
the reported rejection reason, but never whether a document is kept. Filtering requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline_outer,
    java_method,
    least,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from barflow.llm.columns import with_struct_fields
from barflow.llm.text import WORD_PATTERN, bind, count_matches, or_empty, words
from barflow.operators.frames import record

SAMPLE_ROWS = 1_000
BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignals(NamedTuple):
    """Text metrics available to rules. Each expression is evaluated only when a rule that uses it is reached."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, word_array: Column) -> QualitySignals:
        """Build expressions that count words, characters in words, symbols, duplicate lines (excluding first
        occurrences and lines without words), and words covered by a repeated trigram.
        """
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = (
            size(word_array),
            length(concat_ws("", word_array)),
            count_matches(text, "[#*$%&|<>]"),
            bind(
                lines,
                lambda line_array: size(line_array) - size(array_distinct(line_array)),
            ),
            _count_words_in_repeated_ngrams(word_array),
        )
        return cls(text, *[count.cast("bigint") for count in counts])

    @property
    def n_lines(self) -> Column:
        return count_matches(self.text, r"\S[^\n]*")


class QualityRule(NamedTuple):
    """A named predicate that rejects a text when true. A null result counts as a pass."""

    name: str
    rejects: Callable[[QualitySignals], Column]


class RuleEstimate(NamedTuple):
    rule: QualityRule
    rejected_share: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("too_short", lambda s: s.n_words < 50),
    QualityRule("repeated_phrases", lambda s: 100 * s.n_repeat_words > 50 * s.n_words),
)
# Based on the MassiveText (Rae et al., 2021) and C4 (Raffel et al., 2020) filters, excluding the
# English-specific ones.
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda s: 10 * s.n_symbols > s.n_words),
    QualityRule(
        "word_length",
        lambda s: bind(
            s.word_chars, lambda chars: ~chars.between(3 * s.n_words, 12 * s.n_words)
        ),
    ),
    QualityRule("repeated_lines", lambda s: 2 * s.n_dup_lines > s.n_lines),
    QualityRule(
        "capitals", lambda s: 5 * count_matches(s.text, r"\p{Lu}") > 2 * s.word_chars
    ),
    QualityRule(
        "few_letters",
        lambda s: 10 * count_matches(s.text, r"(?:^|\s)[^\s\p{L}]++(?!\S)")
        > 3 * s.n_words,
    ),
    QualityRule(
        "bullet_lines",
        lambda s: 10 * count_matches(s.text, r"(?md)^[ \t]*+[-•‣◦▪] ") > 9 * s.n_lines,
    ),
    QualityRule(
        "unfinished_lines",
        lambda s: 10 * count_matches(s.text, r"(?md)(?:…|\.\.\.)[ \t\r]*+$")
        > 3 * s.n_lines + 10,
    ),
    QualityRule("placeholder", lambda s: s.text.rlike("(?i)lorem ipsum")),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and return the estimates in execution order (stable sort)."""
    sample_df = docs.select(or_empty(text_col).alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def profile_rules(word_array: Column) -> Column:
        signals = QualitySignals.of(col("text"), word_array)
        return array(
            *[
                record(
                    rule=rule_idx,
                    start=nano_time(),
                    rejected=rule.rejects(signals),
                    end=nano_time(),
                )
                for rule_idx, rule in enumerate(rules)
            ]
        )

    results_by_rule = sample_df.select(
        inline_outer(bind(words("text"), profile_rules))
    ).groupBy("rule")
    stats_rows = results_by_rule.agg(
        count_if("rejected") / F.count("*"), avg(col("end") - col("start"))
    ).collect()
    rule_stats = {
        rule_idx: (rejection_rate, max(cost, 1.0))
        for rule_idx, rejection_rate, cost in stats_rows
    }
    estimates = [
        RuleEstimate(rule, *rule_stats.get(rule_idx, (0.0, 1.0)))
        for rule_idx, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.nanoseconds,
            estimate.nanoseconds,
        ),
    )


def first_rejection_reason(
    signals: QualitySignals, cascade: Sequence[RuleEstimate]
) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    return coalesce(
        *[when(step.rule.rejects(signals), step.rule.name) for step in cascade]
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, unchanged.

    Null and empty texts are rejected as too short. Values exactly at a threshold pass.
    """
    cascade = estimate_rules(docs, rules, sample_rows, text_col)
    text = or_empty(text_col)
    return docs.where(
        bind(
            words(text),
            lambda word_array: first_rejection_reason(
                QualitySignals.of(text, word_array), cascade
            ),
        ).isNull()
    )


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
) -> DataFrame:
    """Add the base signals, ``base_failed``, and the cascade results ``rejected_by`` and ``kept``.

    Signals are 0 for null or empty text and cost O(n log n) in the number of words. ``kept`` is consistent with
    :func:`filter_by_quality`. If several rules would reject a text, the one reported depends on measured timings.
    """
    cascade = estimate_rules(docs, rules, sample_rows, text_col)
    text = or_empty(text_col)

    def compute_signals(word_array: Column) -> Column:
        return record(
            **dict(zip(BASE_SIGNALS, QualitySignals.of(text, word_array)[1:]))
        )

    def evaluate_rules(signal_struct: Column) -> Column:
        counts = {name: signal_struct[name] for name in BASE_SIGNALS}
        signals = QualitySignals(text, **counts)
        base_failed = greatest(*[rule.rejects(signals) for rule in BASE_RULES])
        return record(
            **counts,
            base_failed=base_failed,
            rejected_by=first_rejection_reason(signals, cascade),
        )

    evaluated_df = with_struct_fields(
        docs, bind(bind(words(text), compute_signals), evaluate_rules)
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def _count_words_in_repeated_ngrams(word_array: Column) -> Column:
    """Count the words covered by repeated trigrams, comparing trigrams by 64-bit hash.

    Integers sort much faster than structs, so candidates are first found by packing 32 bits of each hash and
    its position into a single integer.
    """

    def hash_trigram(pos: Column) -> Column:
        return xxhash64(word_array[pos], word_array[pos + 1], word_array[pos + 2])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, idx: least(pos - get(starts, idx - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    start_words = F.slice(word_array, 1, greatest(size(word_array) - 2, lit(0)))
    packed = transform(
        start_words, lambda _, pos: shiftleft(hash_trigram(pos), 32).bitwiseOR(pos)
    )
    candidates = _keep_duplicates_by_key(packed, lambda x: shiftright(x, 32))
    candidate_positions = transform(
        candidates, lambda x: x.bitwiseAND(2**32 - 1).cast("int")
    )
    duplicates = _keep_duplicates_by_key(
        transform(
            candidate_positions, lambda pos: record(hash=hash_trigram(pos), at=pos)
        ),
        itemgetter("hash"),
    )
    return bind(sort_array(duplicates["at"]), count_covered_words)


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items with equal keys must be adjacent when sorted."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, idx - 1)), key(get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), filter_duplicates)

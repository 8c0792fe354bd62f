"""Test quality signals against hand-computed values and SQL, and rule ordering. The low-quality texts are synthetic."""

from pyspark.sql.functions import col, length, raise_error, repeat, sha2

from barflow.llm import queries, queries_sql
from barflow.llm.quality import (
    BASE_SIGNALS,
    RULES,
    QualityRule,
    RuleEstimate,
    QualitySignals,
    estimate_rules,
    first_rejection_reason,
    filter_by_quality,
    with_quality,
)
from barflow.llm.text import words
from barflow.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_random_text,
    collect_sorted_rows,
)
from tests.support import assert_same_rows, to_sorted_pandas, get_physical_plan, run_sql

LINES = [generate_random_text(8, seed) for seed in range(10)]
LOW_QUALITY_TEXTS = {
    "too_short": generate_random_text(49, 0),
    "repeated_phrases": f"{generate_random_text(20, 0)} {generate_random_text(30, 1)} {generate_random_text(20, 0)}",
    "symbols": generate_random_text(60, 0).replace(" ", "# ", 7),
    "word_length": generate_random_text(60, 0).replace(" ", "abcdefghij "),
    "repeated_lines": generate_random_text(90, 0) + "\nmenu" * 5,
    "capitals": generate_random_text(60, 0).upper(),
    "few_letters": f"{generate_random_text(40, 0)} {' '.join(map(str, range(1_000, 1_030)))}",
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "unfinished_lines": "...\n".join(LINES),
    "placeholder": f"{generate_random_text(60, 0)} Lorem ipsum",
}


def test_signals_match_hand_computed_values(spark):
    expected = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "x\n \n \nx\nx\r\n<😀>\x0bé\xa0é": (5, 9, 2, 1, 0),
    }
    rows = collect_sorted_rows(with_quality(documents(spark, expected)))
    assert [tuple(row[name] for name in BASE_SIGNALS) for row in rows] == list(
        expected.values()
    )


def test_each_rule_rejects_its_low_quality_example(spark):
    docs = documents(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            generate_random_text(50, 0),
            generate_random_text(60, 0).replace(" ", "# ", 6),
        ],
    )
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert [row["rejected_by"] for row in collect_sorted_rows(with_quality(docs))] == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
    ]
    assert_same_rows(
        filter_by_quality(docs), docs.where(col("doc_id") >= len(LOW_QUALITY_TEXTS))
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        QualityRule("useless", lambda s: s.n_words < 0),
        QualityRule(
            "slow",
            lambda s: (length(sha2(repeat(s.text, 2_000), 512)) > 0)
            & (s.n_words % 2 == 0),
        ),
        QualityRule("quick", lambda s: s.n_words % 4 == 0),
    ]
    estimates = estimate_rules(
        documents(spark, [generate_random_text(100 + i, i) for i in range(200)]), rules
    )
    assert [
        (estimate.rule.name, estimate.rejected_share) for estimate in estimates
    ] == [
        ("quick", 0.25),
        ("slow", 0.5),
        ("useless", 0),
    ]


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [
        QualityRule("short", lambda s: s.n_words < 5),
        QualityRule("fails", lambda s: raise_error(s.text).isNull()),
    ]
    rejection_reason = first_rejection_reason(
        QualitySignals.of(col("text"), words("text")),
        [RuleEstimate(rule, 1, 1) for rule in rules],
    )
    assert documents(spark, ["two words"]).select(rejection_reason).collect() == [
        ("short",)
    ]


def test_handles_edge_case_rows(spark):
    rows = collect_sorted_rows(with_quality(create_edge_case_documents(spark)))
    assert [(row["n_words"], row["kept"]) for row in rows] == [
        *[(0, False)] * 3,
        (60_000, True),
        (80, True),
        (80, True),
        (70, True),
    ]
    assert {row["_record"] for row in rows} == {"extra"}


def test_query_matches_reference_sql_and_labels(spark, medium_dir, capsys):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert not any(
        node in get_physical_plan(verdicts_df, capsys)
        for node in ("Exchange", "Python", "Arrow")
    )
    result = verdicts_df.toArrow()
    assert_same_rows(result, run_sql(queries_sql.QUALITY_VERDICTS, medium_dir))
    labelled = (
        result.to_pandas()
        .merge(to_sorted_pandas(read_table(spark, medium_dir, "labels")))
        .query("not base_failed")
    )
    assert list(labelled.kept) == list(labelled.quality == 1)

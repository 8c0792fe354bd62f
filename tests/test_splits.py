"""Test dataset splits and folds against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from barflow.operators import splits
from barflow.operators.frames import create_local_df
from barflow.operators.series import Series
from barflow.operators.splits import WalkForward
from barflow.plans import splits as queries
from barflow.plans import splits_sql
from tests.support import (
    assert_same_rows,
    closes,
    to_sorted_pandas,
    get_physical_plan,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return groups of 1 to 59 rows plus one group of 900, with three imbalanced classes."""
    group = when(col("id") < 900, floor(sqrt("id"))).otherwise(99)
    label = lit([2, 0, 0, 1, 0, 2, 0])[(col("id") * col("id") % 13 % 7).cast("int")]
    return spark.range(1_800).select("id", group.alias("group"), label.alias("label"))


def test_random_holdout(spark, awkward_dir, tiny_blocks):
    result = to_sorted_pandas(
        queries.random_holdout(spark, awkward_dir), "symbol", "ts"
    )
    expected = (
        run_sql(splits_sql.TIME_SPLIT, awkward_dir)
        .to_pandas()
        .sort_values(["symbol", "ts"])
    )
    assert list(zip(result.symbol, result.ts)) == list(
        zip(expected.symbol, expected.ts)
    )
    assert sorted(result.row_no) == list(range(len(result)))
    assert (
        (result.split == "test") == (result.row_no < math.ceil(len(result) / 5))
    ).all()
    assert abs(np.corrcoef(result.row_no, result.ts.rank())[0, 1]) < 5 / math.sqrt(
        len(result)
    )


def test_random_split_depends_on_seed_but_not_partitioning(labelled, request):
    baseline = splits.random_split(labelled, ["id"], test_share=0.07).toArrow()
    assert Counter(baseline["split"].to_pylist())["test"] == 126
    reseeded = splits.random_split(labelled, ["id"], seed=1)
    assert (
        values(reseeded, "row_no", "id") != baseline.sort_by("id")["row_no"].to_pylist()
    )
    request.getfixturevalue("tiny_blocks")
    assert_same_rows(
        splits.random_split(labelled.repartition(7, "label"), ["id"], test_share=0.07),
        baseline,
    )


def assert_largest_remainder(group):
    test_size = math.ceil(len(group) / 5)
    quotas = {
        label: divmod(test_size * count, len(group))
        for label, count in Counter(group.label).items()
    }
    unallocated = test_size - sum(base_count for base_count, _ in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: (-quotas[label][1], label))[
        :unallocated
    ]
    expected = Counter(
        {
            label: base_count + (label in rounded_up_labels)
            for label, (base_count, _) in quotas.items()
        }
    )
    assert Counter(group[group.split == "test"].label) == expected


def test_stratified_split_of_three_classes(labelled, tiny_blocks):
    for _, group in to_sorted_pandas(
        splits.stratified_split(labelled, ["id"], ["group"], classes=3)
    ).groupby("group"):
        assert_largest_remainder(group)


def test_proportional_allocation_is_exact_for_large_row_counts(spark):
    counts = [(200_000_000_001, 700_000_000_003, 1_000_000_000_001), (3, 5, 11)]
    df = create_local_df(spark, counts, "places bigint, size bigint, total bigint")
    quotas = df.select(*splits._proportional_divmod(*map(col, df.columns)))
    assert quotas.collect() == [
        divmod(test_size * class_size, total) for test_size, class_size, total in counts
    ]


def test_stratified_holdout(spark, awkward_dir):
    result = to_sorted_pandas(queries.stratified_holdout(spark, awkward_dir))
    assert len(result) == run_sql(splits_sql.STRATIFIED_FOLDS, awkward_dir).num_rows
    for _, group in result.groupby("symbol"):
        assert_largest_remainder(group)
    assert abs(
        np.corrcoef(result.split == "test", result.ts.rank())[0, 1]
    ) < 5 / math.sqrt(len(result))


def test_stratified_folds_of_three_classes(labelled, tiny_blocks):
    result = splits.stratified_folds(
        Series.of(labelled, ["group"], ["id"]), classes=3, folds=4
    )
    for _, group in to_sorted_pandas(result.to_frame(), "id").groupby("group"):
        grouped_labels = [
            label for label, count in Counter(group.label).items() for _ in range(count)
        ]
        for label, rows in group.groupby("label"):
            assert list(rows.fold) == sorted(
                i % 4 + 1
                for i, row_label in enumerate(grouped_labels)
                if row_label == label
            )


def test_block_split_and_slices(spark, labelled):
    result = to_sorted_pandas(splits.block_split(labelled, ["id"]), "row_no")
    assert list(result.split) == (["train"] * 40 + ["test"] * 10) * 36
    assert values(
        splits.slice_rows(Series.of(closes(spark, [5, 6, 7, 8])), 1, 3), "close"
    ) == [6, 7]


@pytest.mark.parametrize(("train", "test"), [(7, 3), (2, 5), (9, 1)])
def test_packed_folds_contain_rows_in_time_order(
    spark, tiny_blocks, monkeypatch, capsys, train, test
):
    monkeypatch.setattr(splits, "FOLDS_PER_STRETCH", 2)
    lengths = {
        "short": train + test - 1,
        "one": train + test,
        "full": train + 2 * test,
        None: train + 2 * test + 1,
    }
    lengths["long"] = 90
    records = [
        (symbol, i, -i)
        for symbol, length in lengths.items()
        for i in reversed(range(length))
    ]
    packed = WalkForward.rolling(train, test).packed(
        create_local_df(spark, records, "symbol string, ts int, v int"), ["v"]
    )
    expected = [
        (symbol, fold, split, start, end, tuple((i, -i) for i in range(start, end)))
        for symbol, length in lengths.items()
        for fold, test_start in enumerate(
            range(train, length - test + 1, test), start=1
        )
        for split, start, end in (
            ("train", test_start - train, test_start),
            ("test", test_start, test_start + test),
        )
    ]
    assert Counter(
        (*row[:-1], tuple(map(tuple, row.rows))) for row in packed.collect()
    ) == Counter(expected)
    plan = get_physical_plan(packed, capsys)
    assert plan.index("Generate inline") < plan.index("Exchange")

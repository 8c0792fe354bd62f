"""Test file and table storage: round trips, repeated updates and interrupted writes. File contents are synthetic."""

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median

from barflow import workspace
from barflow.jobs.feature_refresh import FeatureStore
from barflow.jobs.loading import load_download_folder, profile_export
from barflow.jobs.nightly import run_nightly
from barflow.operators.cleaning import get_current_bars
from barflow.operators.features import BASIC, build_feature_table
from barflow.operators.frames import create_local_df
from barflow.operators.groups import DEFAULT_BROADCAST_GROUPS
from barflow.plans import ingestion_sql
from barflow.sources import keyed_table
from barflow.sources.bar_history import BarHistory
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    generate_price_bars,
    day,
    get_physical_plan,
    run_sql,
    values,
)

SCHEMA = "k int, v int"


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_COMMITS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    assert not table.exists() and table.read().collect() == []
    expected = {key: key * 7_919 % 10_007 for key in range(5_000)}
    table.replace(create_local_df(spark, expected.items(), SCHEMA))
    for step in range(1, 7):
        changes = {step: None, step // 2: step, -step: step}
        table.upsert(
            create_local_df(spark, changes.items(), SCHEMA).coalesce(1),
            delete_where=col("v").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert len(table.log.live()) <= 3
    assert dict(table.read().collect()) == expected
    table.compact()
    assert dict(table.read().collect()) == expected and len(table.log.live()) == 1


def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_COMMITS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], version="v")
    for version in (5, 9, 2, 9, 7):
        table.upsert(create_local_df(spark, [(1, version)], SCHEMA))
    assert table.read().collect() == [(1, 9)]


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.replace(create_local_df(spark, [(1, 1)], SCHEMA))
    table.replace(create_local_df(spark, [(1, 2)], SCHEMA))
    os.remove(f"{table.log.live()[-1].path}/_SUCCESS")
    table.upsert(create_local_df(spark, [(2, 3)], SCHEMA))
    assert sorted(table.read().collect()) == [(1, 1), (2, 3)]


@pytest.mark.parametrize("version", [None, "v"])
def test_small_upsert_does_not_shuffle_base_table(spark, tmp_path, capsys, version):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], version=version)
    table.replace(create_local_df(spark, [(key, 0) for key in range(1_000)], SCHEMA))
    table.upsert(create_local_df(spark, [(1, 1)], SCHEMA))
    assert re.search(
        r"\+- Union\n\s+:- BroadcastHashJoin .* LeftAnti",
        get_physical_plan(table.read(), capsys),
    )


def test_trading_days_are_derived_from_bars_without_writing_files(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path))
    for length in (3, 5):
        history.receive(generate_price_bars(spark, {"A": length}))
        files = set(tmp_path.rglob("*"))
        assert (
            sum(row.days.bit_count() for row in history.trading_days().collect())
            == length
        )
        assert set(tmp_path.rglob("*")) == files


def test_only_managed_folders_can_be_removed(spark, tmp_path):
    workspace.remove_managed_folder(spark, str(tmp_path))
    assert tmp_path.exists()
    assert workspace.reserve_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_csv_round_trip_preserves_text(spark, awkward_dir, tmp_path):
    export = read_table(spark, awkward_dir, "subscribers").select(
        "subscriber_id", "padded", "feedback"
    )
    assert_same_rows(
        profile_export(export, str(tmp_path))["export"].fillna(""), export.fillna("")
    )


def test_load_download_folder(spark, tmp_path):
    files = {
        "AAA_old.csv": "Date,Close,Open,High,Low,Volume\n1/3/2022,1,1,1,1,1\n1/4/2022,2,1,1,1,1\nSum,,,,,\n1/5/2022,9",
        "AAA_new.csv": "Volume,Low,High,Open,Close/Last,Date\n1,1,1,1,3,2022-01-04",
        "2@B%2E+%20.csv": "Not found",
        "3@CCC.csv": "",
    }
    (tmp_path / "in").mkdir()
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (tmp_path / "in" / name).write_text(content)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    scratch_dir = workspace.reserve_scratch_folder(spark, "unused").rpartition("/")[0]
    staged_before = workspace.list_folder(spark, scratch_dir)
    tables = load_download_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert workspace.list_folder(spark, scratch_dir) == staged_before
    assert values(tables["bars"].where("symbol = 'AAA'"), "close") == [1, 3]
    assert values(tables["rejected_lines"], "reason", "line_no") == [
        "bad_date",
        "field_count",
    ]
    rejected = sorted(row[:3] for row in tables["rejected_files"].collect())
    assert rejected == [(2, "B.+ ", "no_close"), (3, "CCC", "empty")]


def test_incremental_nightly_run_matches_full_rebuild(spark, awkward_dir, tmp_path):
    bars, quotes, tree = [
        read_table(spark, awkward_dir, name)
        for name in ("price_bars", "raw_quotes", "saved_tree")
    ]
    in_first_run = col("quote_id") <= quotes.agg(median("quote_id")).first()[0]
    run_nightly(
        bars.where("bar_id % 41 != 0"), quotes.where(in_first_run), tree, str(tmp_path)
    )
    result = run_nightly(bars, quotes.where(~in_first_run), tree, str(tmp_path))
    assert_same_rows(
        result["bars"], run_sql(ingestion_sql.MERGE_QUOTES_INTO_BARS, awkward_dir)
    )
    assert_same_rows(
        result["signals"], run_sql(ingestion_sql.NIGHTLY_SIGNALS, awkward_dir)
    )
    assert_same_rows(
        result["features"],
        build_feature_table(result["bars"], BASIC, labelled=False, keep=["close"]),
    )


def test_updates_above_row_threshold_are_not_broadcast_despite_small_files(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    update_count = DEFAULT_BROADCAST_GROUPS + 1
    table.replace(create_local_df(spark, [(-1, 0), (0, 0)], SCHEMA))
    table.upsert(spark.range(update_count).selectExpr("int(id) as k", "1 as v"))
    assert "Broadcast" not in get_physical_plan(table.read(), capsys)
    assert table.read().agg(count("*"), F.sum("v")).first() == (
        update_count + 1,
        update_count,
    )


def test_rebuilt_features_are_written_without_extra_shuffle(
    spark, tmp_path, capsys, monkeypatch
):
    store = FeatureStore(spark, str(tmp_path), BASIC)
    feed = generate_price_bars(spark, {"A": 70, "B": 70})
    written_dfs = []
    store.history.reset(feed)

    def recording_writer(df):
        written_dfs.append(df)
        return workspace.parquet_writer(df)

    monkeypatch.setattr(keyed_table, "parquet_writer", recording_writer)
    store.features.rebuild()
    assert [get_physical_plan(df, capsys).count("Exchange") for df in written_dfs] == [
        1
    ]
    assert_same_rows(
        store.features.read(), build_feature_table(get_current_bars(feed), BASIC)
    )

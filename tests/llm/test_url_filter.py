"""Test URL allow/block lists against a brute-force reference. All hosts are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barflow.llm import queries, queries_sql
from barflow.llm.url_filter import DigestArray, UrlList, _parts
from barflow.operators.frames import create_local_df
from tests.llm.corpus import collect_sorted_rows, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, run_sql

RULES_SCHEMA = "verdict string, host string, path string"


def collect_url_verdicts(spark, urls: list, url_list: UrlList, **options) -> list[dict]:
    pages = with_clashing_columns(
        create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    )
    return collect_sorted_rows(url_list.judge(pages, **options), "page_id")


def test_sharded_list_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product(["a", "ba", "c"], repeat=n)
    ]
    host_paths = list(itertools.product(hosts, ["", "/", "/x", "/x/", "/xé", "/x/yz"]))
    rules = [
        (rng.choice(["allow", "block"]), *host_path)
        for host_path in rng.choices(host_paths, k=90)
    ]
    UrlList.build(
        create_local_df(spark, rules, RULES_SCHEMA), str(tmp_path), shard_rules=10
    )
    rows = collect_url_verdicts(
        spark,
        [f"http://{host}{path}?/x" for host, path in host_paths],
        UrlList.open(spark, str(tmp_path)),
    )
    for (host, path), row in zip(host_paths, rows, strict=True):
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, 0, "allow", None)
        )[2:]


def test_probes_only_rule_shapes_that_can_match_url(spark):
    url_list = UrlList(
        1, {}, sorted(itertools.product(range(1, 9), range(200)), reverse=True)
    )
    (probes,) = (
        spark.range(1)
        .select(url_list._probes(_parts(lit("a.org"), lit("/x")))["rule"])
        .first()
    )
    assert probes == ["a.org/x", "a.org/", "a.org", "org/x", "org/", "org"]


def test_lookup_resolves_hash_collisions():
    entries = pa.record_batch(
        {
            "digest": [-5, 7, 7, 7],
            "rule": ["a/", "b/", "c/", "d/"],
            "verdict": ["block"] * 4,
        }
    )
    indices = DigestArray(entries).find(
        np.array([7, 7, -5, 9, -9]), pa.array(["d/", "e/", "b/", "d/", "a/"])
    )
    assert indices.tolist() == [3, -1, -1, -1, -1]


def test_handles_edge_case_urls(spark, tmp_path):
    expected = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.com/en/", "", "", None),
        ("http://example.com", "example.com", "", None),
        (
            "HTTP://WWW.Example.COM/en/A#b",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/?u=http://a.net/es/", "example.com", "/EN/", "com/"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None),
        *[
            (
                f"://{'a.' * 9_000}net/fr/\n{'x' * 90_000}",
                f"{'a.' * 9_000}net",
                f"/fr/\n{'x' * 90_000}",
                "net/fr/",
            )
        ]
        * 2,
    ]
    url_list = UrlList.build(
        create_local_df(spark, queries.URL_RULES, RULES_SCHEMA), str(tmp_path)
    )
    rows = collect_url_verdicts(spark, [url for url, *_ in expected], url_list)
    assert [
        (row["url"], row["host"], row["path"], row["rule"]) for row in rows
    ] == expected
    assert {row["_parts"] for row in rows} == {"extra"}


def test_empty_list_returns_default_verdict(spark, tmp_path):
    url_list = UrlList.build(create_local_df(spark, [], RULES_SCHEMA), str(tmp_path))
    assert (
        collect_url_verdicts(spark, ["http://a.org/"], url_list, default="block")[0][
            "verdict"
        ]
        == "block"
    )


def test_rejects_malformed_rule(spark, tmp_path):
    with pytest.raises(Exception, match="not a valid URL rule"):
        UrlList.build(
            create_local_df(spark, [("block", None, "/")], RULES_SCHEMA), str(tmp_path)
        )


def test_query_matches_reference_sql_without_shuffle(spark, medium_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    plan = get_physical_plan(verdicts_df, capsys)
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<page_id:bigint,url:string>" in plan
    )
    assert_same_rows(verdicts_df, run_sql(queries_sql.URL_VERDICTS, medium_dir))

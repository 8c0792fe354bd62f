"""Test WARC round trips, revisit records and the merged capture index. All pages and records are synthetic."""

import gzip
import io
import random
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from barflow.llm import queries
from barflow.llm.capture_index import build_capture_index, merge_runs
from barflow.llm.task_files import read_manifest
from barflow.llm.urls import url_key
from barflow.llm.warc import find_archives, read_archives, restore_pages, write_archives
from barflow.llm.warc_records import build_compressed_record, read_records
from barflow.operators.frames import create_local_df
from barflow.sources.tables import read_table
from tests.llm.corpus import collect_sorted_rows, with_clashing_columns
from tests.support import day

PAGES_SCHEMA = "page_id bigint, url string, html string, seen timestamp"
BODY = "é" * 50
EDGE_CASE_PAGES = [
    (1, None, None, None),
    (2, "http://a.org/x y\r\nWARC-Type: revisit", "", day(0)),
    (3, "http://a.org/", BODY, day(5)),
    (4, "http://b.org/", BODY, day(180.5)),
    (4, "http://b.org/", BODY, day(180.5)),
    (5, "http://a.org/", "x" * 99, day(1)),
    (6, "http://a.org/", "x" * 99, day(1)),
    (
        7,
        "http://a.org/long",
        "\r\n\r\nWARC/1.1\r\n" + random.Random(0).randbytes(1_500_000).hex(),
        day(1),
    ),
    (None, "http://c.org/", BODY, day(1)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archives") / "with space"
    write_archives(
        with_clashing_columns(create_local_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)),
        str(path),
        col("seen"),
    )
    return path


def test_writes_response_and_revisit_records(spark, folder):
    rows = collect_sorted_rows(
        read_archives(read_manifest(spark, str(folder))), "page_id"
    )
    payloads = [(html or "").encode() for _, _, html, _ in EDGE_CASE_PAGES]
    assert [(row["payload_bytes"], row["payload_digest"]) for row in rows] == [
        (len(payload), sha256(payload).hexdigest()) for payload in payloads
    ]
    assert [(row["record_type"], row["refers_to"]) for row in rows] == [
        ("revisit", 3) if page[0] == 4 else ("response", None)
        for page in EDGE_CASE_PAGES
    ]
    assert [row["url"] for row in rows[:2]] == [
        "about:blank",
        "http://a.org/x%20y%0D%0AWARC-Type:%20revisit",
    ]
    assert [row["fetched_at"] for row in rows[1:]] == [
        page[3] for page in EDGE_CASE_PAGES[1:]
    ]

    revisit = rows[3]
    gzip_member = Path(revisit["path"].removeprefix("file:")).read_bytes()[
        revisit["offset"] :
    ][: revisit["length"]]
    record = gzip.decompress(gzip_member)
    assert (
        record.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
        and b"WARC-Date: 2022-07-02T12:00:00Z" in record
    )
    assert BODY.encode() not in record


def test_restores_pages_and_ignores_orphan_files_from_failed_tasks(spark, folder):
    (folder / "files" / "lost.warc.gz").write_bytes(b"\x1f\x8b")
    rows = collect_sorted_rows(
        restore_pages(read_manifest(spark, str(folder))), "page_id"
    )
    assert [row["html"] for row in rows] == [
        html or "" for _, _, html, _ in EDGE_CASE_PAGES
    ]


def test_index_is_globally_sorted_and_splits_hot_url_across_shards(spark, tmp_path):
    rng = random.Random(0)
    hosts = ["hot.org"] * 400 + [
        f"{rng.choice('aé😀ｚ')}{rng.randint(0, 30)}.example.com" for _ in range(500)
    ]
    rng.shuffle(hosts)
    pages = [
        (i, f"http://{host}/", f"page {i}", day(rng.randint(0, 50)))
        for i, host in enumerate(hosts)
    ]
    archives = write_archives(
        create_local_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        col("seen"),
        archive_bytes=25_000,
    )
    assert archives.count() > 12
    rows = (
        build_capture_index(read_archives(archives), shard_captures=100)
        .toArrow()
        .to_pylist()
    )
    keys = [(row["url_key"], row["fetched_at"], row["page_id"]) for row in rows]
    positions = [(row["shard"], row["position"]) for row in rows]
    assert (
        len(keys) == 900
        and keys == sorted(set(keys))
        and positions == sorted(set(positions))
    )
    assert len({row["shard"] for row in rows if row["url_key"] == "org,hot)/"}) >= 3


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randint(0, 9))) for _ in range(count)]
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_to_surt_form(spark):
    expected = {
        "https://www.Example.org/a?b#c": "org,example)/a?b",
        "http://user@a.example.org:80": "org,example,a)/",
        "http://example.org:8080/A": "org,example:8080)/A",
        "about:blank": "about:blank",
    }
    assert (
        dict(
            create_local_df(spark, zip(expected), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected
    )


def test_reads_third_party_archives(spark, tmp_path):
    headers = {
        "warc-type": "response",
        "WARC-Target-URI": "http://a.org/",
        "WARC-Date": "2022-01-03T00:00:00Z",
    }
    gzip_members = build_compressed_record(
        {"WARC-Type": "warcinfo"}, b"x"
    ), build_compressed_record(headers, b"HTTP/1.0 200\r\n\r\nhi")
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    (row,) = collect_sorted_rows(
        read_archives(find_archives(spark, str(tmp_path)), payloads=True), "offset"
    )
    assert (row["page_id"], row["fetched_at"], row["payload"], row["offset"]) == (
        None,
        day(0),
        b"hi",
        len(gzip_members[0]),
    )


@pytest.mark.parametrize(
    "damaged",
    [build_compressed_record({}, b"abc")[:-3], gzip.compress(b"not an archive")],
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged)))


def test_query_payload_digests_match_source_pages(spark, small_dir):
    pages = collect_sorted_rows(read_table(spark, small_dir, "pages"), "page_id")
    rows = collect_sorted_rows(queries.archived_captures(spark, small_dir), "page_id")
    assert [row["payload_digest"] for row in rows] == [
        sha256(page["html"].encode()).hexdigest() for page in pages
    ]


def test_archives_url_with_invalid_utf8(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    pages = spark.sql(
        "SELECT 1L AS page_id, concat('http://a.org/', string(X'FF')) AS url, 'text' AS html"
    )
    assert read_archives(write_archives(pages, str(tmp_path))).select(
        "url"
    ).collect() == [("http://a.org/\ufffd",)]

"""Test that batched text processing does not retain memory in a reused Python worker."""

import mmap
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm import batches


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_finished_task_releases_memory(monkeypatch):
    def build_mapper():
        arrays = [pa.repeat(i, 1 << 17) for i in range(256)]
        return lambda texts: pc.add(pc.binary_length(texts), len(arrays))

    monkeypatch.setattr(batches, "F", mock.Mock())
    monkeypatch.setattr(batches, "or_empty", mock.Mock())
    batches.map_texts("text", build_mapper, "bigint")
    udf_func = batches.F.arrow_udf.call_args.args[0]
    texts = pa.array(["", "abc"])
    pool = pa.default_memory_pool()
    pool.release_unused()
    rss_before = get_rss_bytes()
    assert [batch.to_pylist() for batch in udf_func(iter([texts]))] == [[256, 259]]
    assert get_rss_bytes() - rss_before < 64 << 20
    assert pa.default_memory_pool().backend_name == pool.backend_name

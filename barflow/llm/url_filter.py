"""URL allowlists and blocklists of any size, stored as sorted arrays of 64-bit digests.

Spark builds a list once and writes it as shards to a shared folder. Tasks memory-map the shards and probe them
with a vectorised binary search. This avoids shuffling the pages or broadcasting the list, and is unaffected by
host skew. Each digest match is verified against the stored rule to guard against hash collisions.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    pmod,
    raise_error,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from barflow.llm.batches import find_run_starts
from barflow.llm.columns import make_unique_column_name, with_struct_fields
from barflow.llm.task_files import (
    commit_manifest,
    create_file,
    resolve_data_folder,
    open_file,
    read_manifest,
)
from barflow.llm.text import or_empty
from barflow.llm.urls import extract_host, lower_ascii, extract_path
from barflow.models.shards import ship_module_to_executors
from barflow.operators.frames import record
from barflow.workspace import stage

ship_module_to_executors(__name__)

ALLOW, BLOCK = "allow", "block"
SHARD_RULES = 2_000_000


class DigestArray:
    """Zero-copy view of one shard's ``digest``, ``rule`` and ``verdict`` columns, sorted by digest."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self.entries = entries
        self._digests = entries["digest"].to_numpy()

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return each key's row index, or -1 if absent. Collisions are resolved by scanning adjacent entries."""
        row_indices = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        positions = np.searchsorted(self._digests, digests)
        while len(pending):
            hit = (positions < len(self._digests)) & (
                self._digests.take(positions, mode="clip") == digests[pending]
            )
            pending, positions = pending[hit], positions[hit]
            is_match = pc.equal(
                self.entries["rule"].take(positions), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            row_indices[pending[is_match]] = positions[is_match]
            pending = pending[~is_match]
            positions = positions[~is_match] + 1
        return row_indices


@dataclass(frozen=True)
class UrlList:
    """A stored rule list: its shard files and the distinct ``(host label count, path length)`` rule shapes."""

    shard_count: int
    files: dict[int, str]
    shapes: Sequence[tuple[int, int]]

    @classmethod
    def build(
        cls, rules: DataFrame, folder: str, shard_rules: int = SHARD_RULES
    ) -> UrlList:
        """Write ``rules`` (``host``, ``path``, ``verdict``) as shards to a new shared ``folder``.

        A null or empty path matches every URL on the host. If a rule has conflicting verdicts, block takes precedence.
        Raises an error if a rule has no host, a path that does not start with ``/``, or an unknown verdict.
        """
        host, path = lower_ascii("host"), or_empty("path")
        is_valid = (
            host.rlike(r"^[^/?#]+\z")
            & path.rlike(r"^(/|\z)")
            & col("verdict").isin(ALLOW, BLOCK)
        )
        error = raise_error(
            concat_ws(" ", lit("not a valid URL rule:"), "verdict", "host", "path")
        )
        shape = _rule_shape(host, path).alias("shape")
        keyed = rules.select(
            when(is_valid, concat(host, path)).otherwise(error).alias("rule"),
            shape,
            "verdict",
        )
        entries = stage(
            keyed.groupBy("rule", "shape").agg(F.max("verdict").alias("verdict")),
            "url-rules",
        )
        shard_count = max(1, math.ceil(entries.count() / shard_rules))
        data_folder = resolve_data_folder(rules.sparkSession, folder)

        def write_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = (
                shard.select(["digest", "rule", "verdict"])
                .sort_by("digest")
                .combine_chunks()
            )
            shard_path, file = create_file(data_folder, ".arrow")
            with file, pa.ipc.new_file(file, sorted_shard.schema) as writer:
                writer.write_table(sorted_shard)
            shapes = np.unique(
                pc.list_flatten(shard["shape"]).to_numpy().reshape(-1, 2), axis=0
            ).tolist()
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "shards": [shard_count],
                    "path": [shard_path],
                    "shapes": [shapes],
                }
            )

        sharded = entries.withColumn("digest", xxhash64("rule")).withColumn(
            "shard", pmod("digest", lit(shard_count))
        )
        schema = "shard bigint, shards bigint, path string, shapes array<array<bigint>>"
        commit_manifest(
            sharded.groupBy("shard").applyInArrow(write_shard, schema), folder
        )
        return cls.open(rules.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> UrlList:
        shards = read_manifest(spark, folder).collect()
        shapes = sorted(
            {tuple(shape) for shard in shards for shape in shard.shapes}, reverse=True
        )
        return cls(
            shards[0].shards if shards else 1,
            {shard.shard: shard.path for shard in shards},
            shapes,
        )

    def judge(
        self, pages: DataFrame, default: str = ALLOW, url: str = "url"
    ) -> DataFrame:
        """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict``.

        A rule matches URLs on its host and all subdomains by path prefix. Ties in rule length go to the longer
        host. Unmatched URLs get the ``default`` verdict; a null or empty URL, or one without ``://``, has an empty
        host and path and never matches. Each URL is probed at most once per rule shape, regardless of its length.
        Duplicate rows get the same verdict. Other columns are preserved unless an output column has the same name.
        """
        shard_count, files = self.shard_count, self.files

        def find_longest_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_LazyShardReader(shard_count, files).longest, batches)

        parts_col = make_unique_column_name(pages, "_parts")
        match_col = make_unique_column_name(pages, "_found")
        parsed = pages.withColumn(
            parts_col, _parts(extract_host(url), extract_path(url))
        )
        host = col(parts_col)["host"]
        path = col(parts_col)["path"]
        lookup_udf = arrow_udf(
            find_longest_matches, "rule string, verdict string"
        ).asNondeterministic()
        verdict = coalesce(col(match_col)["verdict"], lit(default))
        result = record(
            host=host, path=path, rule=col(match_col)["rule"], verdict=verdict
        )
        return with_struct_fields(
            parsed.withColumn(match_col, lookup_udf(self._probes(col(parts_col)))),
            result,
        ).drop(parts_col, match_col)

    def _probes(self, parts: Column) -> Column:
        """Build a lookup key and its digest for each rule shape that the URL is long enough to match."""
        host = parts["host"]
        path = parts["path"]
        url_shape = parts["shape"]
        rule_shapes = from_json(lit(json.dumps(self.shapes)), "array<array<int>>")
        shapes = F.filter(
            rule_shapes,
            lambda shape: (shape[0] <= url_shape[0]) & (shape[1] <= url_shape[1]),
        )

        def build_key(shape: Column) -> Column:
            return concat(
                call_function("substring_index", host, lit("."), -shape[0]),
                left(path, shape[1]),
            )

        return transform(
            transform(shapes, build_key),
            lambda rule: record(digest=xxhash64(rule), rule=rule),
        )


def _rule_shape(host: Column, path: Column) -> Column:
    return array(size(split(host, r"\.")), length(path))


def _parts(host: Column, path: Column) -> Column:
    return record(host=host, path=path, shape=_rule_shape(host, path))


class _LazyShardReader:
    """Per-task reader for a stored rule list that opens each shard on first access."""

    def __init__(self, shard_count: int, files: dict[int, str]) -> None:
        self._count, self._files = shard_count, files
        self._shard = functools.cache(
            lambda n: DigestArray(pa.ipc.open_file(open_file(files[n])).get_batch(0))
        )

    def longest(self, probes: pa.ListArray) -> pa.StructArray:
        digests, keys = probes.flatten().flatten()
        digests = digests.to_numpy()
        shard_ids = digests % self._count
        verdicts = np.full(len(keys), None)
        for shard_id in self._files.keys() & set(np.unique(shard_ids).tolist()):
            shard = self._shard(shard_id)
            key_indices = np.flatnonzero(shard_ids == shard_id)
            row_indices = shard.find(digests[key_indices], keys.take(key_indices))
            verdicts[key_indices[row_indices >= 0]] = shard.entries["verdict"].take(
                row_indices[row_indices >= 0]
            )
        hits = np.flatnonzero(verdicts)
        page_indices = pc.list_parent_indices(probes).to_numpy()[hits]
        order = np.lexsort((-pc.utf8_length(keys.take(hits)).to_numpy(), page_indices))
        longest_hits = order[find_run_starts(page_indices[order])]
        best_indices = np.full(len(probes), -1)
        best_indices[page_indices[longest_hits]] = hits[longest_hits]
        match_indices = pa.array(best_indices, mask=best_indices < 0)
        columns = [
            keys.take(match_indices),
            pa.array(verdicts, pa.string()).take(match_indices),
        ]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of steps is polylogarithmic in component size. Most duplicate
clusters are small and quickly converge to stars. These are excluded from later iterations, so the extra steps
needed by a long chain shuffle only its own edges. Each step is materialised to shared storage to truncate the
lineage and survive executor loss. Distributed steps are not worth the overhead for a few megabytes, so once at
most ``TASK_EDGES`` edges remain, a single task resolves them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from barflow.llm.skew import salted_join
from barflow.models.shards import ship_module_to_executors
from barflow.operators.frames import union_by_name
from barflow.workspace import save_parquet, reserve_scratch_folder, scratch_scope, stage

ship_module_to_executors(__name__)

TASK_EDGES = 250_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component_id``, the smallest reachable node id.

    The smallest node of each component is omitted. Self-loops, duplicate edges and nulls are ignored.
    """
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("parent"),
    )
    edges = stage(oriented_edges.where(col("node") != col("parent")), "edges")
    stars = []
    while edges.count() > TASK_EDGES:
        updated_edges = _flattened(edges)
        stars.append(
            updated_edges.where("in_star").select(
                "node", col("parent").alias("component_id")
            )
        )
        edges = updated_edges.where(~col("in_star")).drop("in_star")
    return union_by_name(
        stage(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "node bigint, component_id bigint"
            ),
            "components",
        ),
        *stars,
    )


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add ``component_id`` by joining on the ``node`` column. Unmatched nodes default to their own id."""
    joined_df = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined_df.withColumn("component_id", coalesce("component_id", node))


def _flattened(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star round and save the edges with ``in_star``, releasing intermediate tables."""
    output_dir = reserve_scratch_folder(edges.sparkSession, "edges")
    with scratch_scope(edges.sparkSession):
        for step in (_large_star, _small_star):
            edges = stage(step(edges).distinct(), "edges")
        return save_parquet(_with_stars_marked(edges), output_dir)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    joined_df = salted_join(edges, min_parents, "parent", "node", "left")
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    joined_df = salted_join(
        edges,
        edges.groupBy("node").agg(F.min("parent").alias("smallest")),
        "node",
        "parent",
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined_df.select(child.alias("node"), col("smallest").alias("parent"))


def _with_stars_marked(edges: DataFrame) -> DataFrame:
    """Flag an edge as ``in_star`` if its parent is a root and none of that root's children has another edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    internal_nodes = degrees.where((col("is_child") == 1) & (col("edges") > 1)).select(
        col("id").alias("node")
    )
    unconverged = (
        salted_join(edges, internal_nodes, "node", "parent")
        .select("parent")
        .union(internal_nodes)
        .distinct()
    )
    flagged_edges = salted_join(
        edges, unconverged.withColumn("unsettled", lit(True)), "parent", "node", "left"
    )
    return flagged_edges.select(
        "node", "parent", col("unsettled").isNull().alias("in_star")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find in memory, repeatedly attaching each root to its smallest adjacent root and compressing paths."""
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *[[batch["node"], batch["parent"]] for batch in batches],
        ]
    )
    ids, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": ids, "component_id": ids[roots]}).filter(
        ids != ids[roots]
    )

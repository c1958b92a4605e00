"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from supplyloom.llm.cluster import Scratch
from supplyloom.operators.joins import lookup_join
from supplyloom.runtime import checkpoint_and_count

# Number of edges a task merges at a time, using tens of megabytes of memory.
LINKS_AT_ONCE = 1 << 19


def find_component_roots(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges as two long columns.

    Roots have no row of their own. In each iteration, tasks first merge their edges locally, which
    leaves even high-degree nodes with only a few. The remaining edges are then aggregated by node,
    and pointer jumping moves each node to its grandparent, roughly halving all path lengths.
    """
    edges = input_edges.toDF("node", "root")
    while True:
        edges, num_edges = checkpoint_and_count(edges, store=scratch.table)
        edges = scratch.table(
            _merge_edges(edges.coalesce(num_edges // LINKS_AT_ONCE + 1))
        )
        parent_markers = edges.selectExpr("root AS node", "null AS root")
        parents = scratch.table(
            edges.union(parent_markers)
            .groupBy("node")
            .agg(
                F.min("root").alias("root"),
                expr("min(root) < max(root) OR count(root) < count(*)").alias(
                    "unsettled"
                ),
            )
            .filter(col("root").isNotNull())
        )
        if parents.filter("unsettled").isEmpty():
            return parents.drop("unsettled")
        grandparents = parents.selectExpr("node AS root", "root AS above")
        edges = lookup_join(edges, grandparents, ["root"]).selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        edges = _merge_edges(edges.repartition("node").sortWithinPartitions("node"))


def relabel(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each ``label`` with its root, if any, in the output of ``find_component_roots``."""
    joined_df = rows.join(roots_df.toDF("label", "root"), "label", "left")
    return joined_df.withColumn("label", coalesce("root", "label")).drop("root")


def _merge_edges(edges: DataFrame) -> DataFrame:
    batch_size = LINKS_AT_ONCE
    return edges.mapInArrow(
        lambda batches: _merge_locally(_coalesce_batches(batches, batch_size)),
        edges.schema,
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= batch_size:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch, linking every node directly to its smallest reachable node."""
    last_edge = np.zeros((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [last_edge, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        # Carry the last edge over, as its node may have more edges in the next batch.
        last_edge = edges[:, -1:]
        nodes, (src, dst) = np.unique(edges, return_inverse=True)
        root = np.arange(len(nodes))
        while (unmerged := root[src] != root[dst]).any():
            root_pairs = root[src[unmerged]], root[dst[unmerged]]
            np.minimum.at(root, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while (root[root] != root).any():
                root = root[root]
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "root": nodes[root[has_parent]]}
        )

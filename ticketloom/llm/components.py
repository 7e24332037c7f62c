"""Connected components by iterative graph contraction, with a bounded number of edges per task."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from ticketloom.llm.arrays import combine_hashes
from ticketloom.llm.workers import map_batches
from ticketloom.operators.joins import salted_join
from ticketloom.scratch import materialize, materialize_with_metrics


def roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _contract_edges(edges: list[pa.RecordBatch], level: int) -> pa.RecordBatch:
    """Label each local component with its lowest-hash node, so that different tasks tend to pick the same root."""
    table = pa.Table.from_batches(edges)
    nodes, endpoints = np.unique(
        np.concatenate([table["a"], table["b"]]), return_inverse=True
    )
    hash_order = np.argsort(
        combine_hashes(
            combine_hashes(nodes.view(np.uint64), np.uint64(level)), np.uint64(level)
        )
    )
    left, right = np.split(np.argsort(hash_order)[endpoints], 2)
    return pa.record_batch(
        {
            "node": nodes[hash_order],
            "root": nodes[hash_order][roots(left, right, len(nodes))],
        }
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], level: int, max_links: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_links:
            yield _contract_edges(buffer, level)
            buffer = []
    if buffer:
        yield _contract_edges(buffer, level)


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` (long ids) with a representative node as its ``component``.

    Each task contracts the components of its own edges. Nodes seen by several tasks connect their local roots,
    forming a smaller graph for the next level. Each level is materialized to truncate the lineage.
    """
    edges, metrics = materialize_with_metrics(edges.select("a", "b"))
    levels = []
    while metrics["rows"]:
        num_partitions = ceil(metrics["rows"] / links_per_task)
        partitioned = edges.repartition(
            num_partitions, pmod(xxhash64("a"), lit(num_partitions))
        ).sortWithinPartitions("a", "b")
        contract = partial(
            _contract_partition, level=len(levels), max_links=links_per_task
        )
        local_roots = materialize(
            map_batches(partitioned, contract, "node long, root long")
        )
        node_roots = local_roots.groupBy("node").agg(
            sort_array(collect_set("root")).alias("roots")
        )
        levels.append(local_roots.groupBy("node").agg(F.min("root").alias("component")))
        root_edges = node_roots.select(
            col("roots")[0].alias("a"), explode("roots").alias("b")
        ).filter("a != b")
        edges, metrics = materialize_with_metrics(root_edges.distinct())
    if not levels:
        return edges.toDF("node", "component")
    labels = materialize(levels.pop())
    for level in reversed(levels):
        merged = salted_join(
            level, labels.toDF("component", "merged"), "component", "node", "left"
        )
        labels = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels

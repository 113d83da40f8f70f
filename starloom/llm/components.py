"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import write_scratch_table
from starloom.operators.joins import lookup_join

BLOCK_EDGES = 500_000


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Return each connected `node` with its `root`, the smallest node ID in its component.

    `adjacency` has a `node` and an array of its `neighbours`. Tasks contract each block of edges to
    star graphs before anything is written. Each iteration then links a node's parents to its
    minimum parent and applies pointer jumping, halving long paths until only disjoint stars remain.
    """
    edges = write_scratch_table(_contract_to_stars(adjacency))
    while True:
        node_stats = write_scratch_table(_compute_node_stats(edges))
        if node_stats.where("unsettled").isEmpty():
            return node_stats.select("node", "root")
        with_min_parent = lookup_join(
            edges, node_stats.select("node", F.col("root").alias("least")), ["node"]
        )
        grandparents = node_stats.select(F.col("node").alias("least"), "root")
        relinked = lookup_join(with_min_parent, grandparents, ["least"]).selectExpr(
            "if(parent = least, node, parent) AS node", "array(root) AS neighbours"
        )
        edges = write_scratch_table(
            _contract_to_stars(
                relinked.distinct().coalesce(1 + edges.count() // BLOCK_EDGES)
            )
        )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Find each node's minimum parent, and flag nodes that have not converged.

    A node is `unsettled` if it has multiple parents or is both a parent and a child.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    min_parent = F.min("parent")
    is_parent = F.bool_or(F.isnull("parent"))
    return endpoints.groupBy("node").agg(
        F.coalesce(min_parent, F.col("node")).alias("root"),
        (min_parent.isNotNull() & (is_parent | (min_parent < F.max("parent")))).alias(
            "unsettled"
        ),
    )


def _contract_to_stars(adjacency: DataFrame) -> DataFrame:
    contract = partial(_contract_blocks, BLOCK_EDGES)
    return adjacency.select("node", "neighbours").mapInArrow(
        contract, "node bigint, parent bigint"
    )


def _contract_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for rows in (
        batch[start : start + 1000]
        for batch in batches
        for start in range(0, len(batch), 1000)
    ):
        nodes = np.repeat(
            rows["node"].to_numpy(), rows["neighbours"].value_lengths().to_numpy()
        )
        block.append(np.stack((nodes, rows["neighbours"].flatten().to_numpy())))
        num_edges += len(nodes)
        if num_edges >= size:
            yield _contract(np.hstack(block))
            block, num_edges = [], 0
    if block:
        yield _contract(np.hstack(block))


def _contract(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its block-local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parents]
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents][is_child]}
    )

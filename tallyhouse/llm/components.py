"""Distributed connected components for graphs of any size.

Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), until each component is a star centered on its smallest node. Between iterations,
each task contracts its own edges locally, which eliminates most of the iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode

from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import materialize

EDGES_PER_TASK = 1_000_000


def _compute_local_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Run union-find on these edges and link each non-root node to the smallest node in its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent][is_child]})


def _contract_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each size-limited block of edges into stars, without a shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _compute_local_stars(buffer)
                buffer = []
        if buffer:
            yield _compute_local_stars(buffer)

    materialized_df = materialize(edges_df)
    num_partitions = max(1, math.ceil(materialized_df.count() / edges_per_task))
    return materialize(
        materialized_df.coalesce(num_partitions).mapInArrow(
            contract_partition, "node long, root long"
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees_df.filter("points_down = 1 AND degree > 1").count() == 0


def _with_min_neighbour(directed_edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = directed_edges_df.groupBy("node").agg(
        least(F.min("root"), "node").alias("smallest")
    )
    return lookup_join(
        directed_edges_df, min_neighbour_df, ["node"], "inner", spread_by=["root"]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    directed_edges_df = _with_min_neighbour(
        edges_df.union(edges_df.select("root", "node"))
    )
    return (
        directed_edges_df.filter("root > node")
        .selectExpr("root AS node", "smallest AS root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    relinked_df = _with_min_neighbour(edges_df).selectExpr(
        "explode(array(node, root)) AS moved", "smallest"
    )
    return relinked_df.filter("moved != smallest").toDF("node", "root").distinct()


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges_df`` has two integer columns. Edge direction, duplicates, self-loops and null endpoints are ignored.
    """
    endpoints = [col(name).cast("long") for name in edges_df.columns]
    oriented_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node > root")
    forest_df = _contract_edges(oriented_df, edges_per_task)
    while not _is_star_forest(forest_df):
        forest_df = _contract_edges(
            _small_star(materialize(_large_star(forest_df))), edges_per_task
        )
    return forest_df

"""Node tables, edge tables and graph metrics for the networks produced by `build_networks`.

A network has one node per option column, so it stays small regardless of the number of respondents;
only the number of networks grows. Iterative algorithms therefore need no shuffles: each task
processes a batch of adjacency matrices at once.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    col,
    expr,
    flatten,
    inline,
    pandas_udf,
    posexplode,
    size,
)

from tallyhouse.functions.numbers import min_max_scale

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NETWORKS_PER_BATCH = 64
# Lower bound on the distance between nodes, which caps the repulsive force.
_MIN_DISTANCE = 0.01
# Attraction toward the centre, which keeps disconnected components from drifting out of view.
_GRAVITY = 0.5
_INITIAL_STEP_SIZE = 0.1


def _keys(networks_df: DataFrame) -> list[str]:
    return [name for name in networks_df.columns if name != "nodes"]


def _node_metric_columns() -> list[Column | str]:
    return [
        "node",
        "weight",
        size(array_remove("links", 0)).cast("bigint").alias("degree"),
        expr("aggregate(links, 0L, (total, rows) -> total + rows)").alias(
            "edge_weight_sum"
        ),
        min_max_scale(
            "weight", array_min("nodes.weight"), array_max("nodes.weight")
        ).alias("scaled_weight"),
    ]


def node_table(networks_df: DataFrame, chosen_only: bool = False) -> DataFrame:
    """Return one row per node with its ``degree`` and its weight min-max scaled over the network's returned nodes."""
    if chosen_only:
        networks_df = networks_df.withColumn(
            "nodes", F.filter("nodes", lambda node: node["chosen"] > 0)
        )
    return networks_df.select("*", inline("nodes")).select(
        *_keys(networks_df), *_node_metric_columns()
    )


def adjacency_table(networks_df: DataFrame) -> DataFrame:
    """Return the `node_table` plus each node's ``position``, and ``neighbours`` and ``edge_weights`` in option order."""
    nodes_df = networks_df.select(
        "*", posexplode("nodes").alias("position", "own")
    ).select("*", "own.*")
    return nodes_df.select(
        *_keys(networks_df),
        "position",
        *_node_metric_columns(),
        expr("filter(nodes.node, (other, n) -> links[n] > 0)").alias("neighbours"),
        array_remove("links", 0).alias("edge_weights"),
    )


def edge_table(networks_df: DataFrame, min_weight: int = 1) -> DataFrame:
    """Return one row per edge with a weight of at least ``min_weight``, with ``n1`` before ``n2`` in option order."""
    keys = _keys(networks_df)
    nodes_df = networks_df.select(
        *keys,
        col("nodes.node").alias("names"),
        posexplode("nodes.links").alias("a", "links"),
    )
    edges_df = nodes_df.select("*", posexplode("links").alias("b", "weight"))
    filtered_df = edges_df.where((col("a") < col("b")) & (col("weight") >= min_weight))
    return filtered_df.select(
        *keys, expr("names[a] AS n1"), expr("names[b] AS n2"), "weight"
    )


def reachable_sets(
    links: np.ndarray, chosen: np.ndarray, min_weight: int
) -> np.ndarray:
    """Return each node's lowest reachable node index and its number of reachable nodes, including itself."""
    num_nodes = links.shape[-1]
    adjacency = (links >= min_weight) & chosen[:, :, None] & chosen[:, None, :]
    reachability = (adjacency | np.eye(num_nodes, dtype=bool)).astype(float)
    for _ in range(num_nodes.bit_length()):
        reachability = np.sign(reachability @ reachability)
    return np.stack([reachability.argmax(axis=-1), reachability.sum(axis=-1)], axis=-1)


def stationary_ranks(
    links: np.ndarray, chosen: np.ndarray, damping: float
) -> np.ndarray:
    """Compute exact weighted PageRank over non-isolated nodes by solving a linear system."""
    weighted_degree = links.sum(axis=-1)
    has_edges = chosen & (weighted_degree > 0)
    transition = links / np.maximum(weighted_degree, 1)[:, None, :]
    teleport = (
        (1 - damping) * has_edges / np.maximum(has_edges.sum(axis=-1, keepdims=True), 1)
    )
    return np.linalg.solve(
        np.eye(links.shape[-1]) - damping * transition, teleport[..., None]
    )


def spring_positions(links: np.ndarray, chosen: np.ndarray, steps: int) -> np.ndarray:
    """Compute a deterministic Fruchterman-Reingold layout of the selected nodes, scaled to [-1, 1]."""
    num_selected = np.maximum(chosen.sum(axis=-1), 1)[:, None, None]
    optimal_distance = 1 / np.sqrt(num_selected)
    node_mask = chosen[..., None]
    repulsion = (
        node_mask & chosen[:, None, :] & ~np.eye(links.shape[-1], dtype=bool)
    ) * optimal_distance**2
    attraction = (
        links / np.maximum(links.max(axis=(1, 2), keepdims=True), 1) / optimal_distance
    )

    # Initialize on a golden-angle spiral, which spaces nodes evenly and avoids symmetries the forces cannot break.
    spiral_index = np.cumsum(chosen, axis=-1)[..., None]
    angle = spiral_index * np.pi * (3 - np.sqrt(5))
    coords = (
        np.concatenate([np.cos(angle), np.sin(angle)], axis=-1)
        * np.sqrt(spiral_index / num_selected)
        / 2
    )
    for max_step in np.linspace(_INITIAL_STEP_SIZE, 0, steps, endpoint=False):
        sq_norms = (coords**2).sum(axis=-1)
        sq_distances = np.maximum(
            sq_norms[:, :, None]
            + sq_norms[:, None, :]
            - 2 * coords @ coords.swapaxes(1, 2),
            _MIN_DISTANCE**2,
        )
        net_repulsion = repulsion / sq_distances - attraction * np.sqrt(sq_distances)
        force = (
            coords * (net_repulsion.sum(axis=-1, keepdims=True) - _GRAVITY)
            - net_repulsion @ coords
        )
        coords = coords + force * max_step / np.maximum(
            np.linalg.norm(force, axis=-1, keepdims=True), max_step
        )

    coords = (
        coords - (coords * node_mask).sum(axis=1, keepdims=True) / num_selected
    ) * node_mask
    extent = np.abs(coords).max(axis=(1, 2), keepdims=True)
    return coords / np.where(extent > 0, extent, 1)


def _compute_node_metrics(
    networks_df: DataFrame, metric_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one row per selected ``node`` with the ``values`` array that ``metric_fn`` computes for it."""

    @pandas_udf("array<double>")
    def compute_metrics(links: pd.Series, chosen: pd.Series) -> pd.Series:
        results = []
        for start in range(0, len(links), _NETWORKS_PER_BATCH):
            batch = slice(start, start + _NETWORKS_PER_BATCH)
            is_selected = np.stack(chosen.iloc[batch].tolist()) > 0
            matrices = np.stack(links.iloc[batch].tolist()).reshape(
                *is_selected.shape, -1
            )
            results.extend(
                metric_fn(matrices, is_selected).reshape(len(is_selected), -1)
            )
        return pd.Series(results)

    # Mark the UDF nondeterministic so Spark does not duplicate the call into inferred filters.
    metrics = compute_metrics.asNondeterministic()(
        flatten("nodes.links"), "nodes.chosen"
    )
    metrics_df = networks_df.select(
        *_keys(networks_df),
        col("nodes.node").alias("names"),
        col("nodes.chosen").alias("chosen"),
        metrics.alias("solution"),
    )
    nodes_df = metrics_df.select(
        "*", posexplode("names").alias("position", "node")
    ).where("chosen[position] > 0")
    values_per_node = expr("int(size(solution) / size(names))")
    return nodes_df.withColumn(
        "values",
        F.slice("solution", col("position") * values_per_node + 1, values_per_node),
    )


def _metric_at(index: int) -> Column:
    return col("values")[index]


def connected_components(networks_df: DataFrame, min_weight: int = 1) -> DataFrame:
    """Return each selected node's ``component``, named after its first option, ignoring edges below ``min_weight``."""
    return _compute_node_metrics(
        networks_df, partial(reachable_sets, min_weight=min_weight)
    ).select(
        *_keys(networks_df),
        "node",
        col("names")[_metric_at(0).cast("int")].alias("component"),
        _metric_at(1).cast("bigint").alias("component_size"),
    )


def page_rank(networks_df: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the PageRank ``centrality`` of each non-isolated node. Values sum to 1 within a network."""
    nodes_df = _compute_node_metrics(
        networks_df, partial(stationary_ranks, damping=damping)
    )
    return nodes_df.select(
        *_keys(networks_df), "node", _metric_at(0).alias("centrality")
    ).where("centrality > 0")


def spring_layout(networks_df: DataFrame, steps: int = 50) -> DataFrame:
    """Return ``x`` and ``y`` coordinates for each selected node, placing strongly linked nodes close together."""
    nodes_df = _compute_node_metrics(
        networks_df, partial(spring_positions, steps=steps)
    )
    return nodes_df.select(
        *_keys(networks_df), "node", _metric_at(0).alias("x"), _metric_at(1).alias("y")
    )

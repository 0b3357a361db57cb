"""Exact top-k inner product search, using an index keyed by nearest pivot and distance to that pivot.

The vectors of each pivot are sorted by distance and split into annuli, which are stored in segments of
bounded size (based on Jagadish et al., "iDistance", 2005). The triangle inequality gives a lower bound
on the distance from a query to any vector in an annulus, and ``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` turns
that into an upper bound on the score. A query first searches its nearest pivot, which gives a threshold
for its k-th best score. It then prunes the pivots and annuli whose upper bound is below that threshold.

Vectors hold integers, so scores and ties are exact. Queries are shuffled in blocks and never broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, to_column
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.skew import get_shuffle_task_count
from tallyhouse.session import materialize

VECTORS_PER_PIVOT = 4096
MAX_PIVOTS = 4096
SAMPLES_PER_PIVOT = 32
SEGMENT_VECTORS = 8192
ANNULI_PER_SEGMENT = 16

_BLOCK_ROWS = 1024
_KMEANS_ITERATIONS = 5
_NO_SCORE_THRESHOLD = -(1 << 63)
# Upper bounds are padded by this fraction of the squared norms involved, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-5
_QUERY_DDL = "struct<id:bigint,variant:bigint,floor:bigint,vector:array<bigint>>"


class Annuli(NamedTuple):
    """The inner radius, outer radius and maximum squared vector norm of each annulus."""

    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, non-finite and overflowing components become null."""
    scaled = transform(to_column(vector), lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < float(1 << 63), floor(x)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed.filter(
        F.col("id").isNotNull() & (squared_norm < float(1 << 62))
    ).distinct()


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(matrix)[:, None]
            + _squared_norms(pivots)
            - 2 * matrix @ pivots.T,
            0,
        )
    )


def _assign_nearest_pivot(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    blocks = np.array_split(matrix, 1 + len(matrix) // _BLOCK_ROWS)
    return np.concatenate(
        [_pivot_distances(block, pivots).argmin(axis=1) for block in blocks]
    )


def _score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: Annuli
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus. The annuli share one pivot or have one each."""
    distances = _pivot_distances(queries, pivots)
    gaps = np.maximum(np.maximum(distances - annuli.outer, annuli.inner - distances), 0)
    squared_norm_sums = _squared_norms(queries)[:, None] + annuli.square
    return (squared_norm_sums - gaps * gaps) / 2 + _BOUND_TOLERANCE * (
        squared_norm_sums + _squared_norms(pivots)
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using much faster floating point when it is exact (all sums below 2^53)."""
    if _squared_norms(left).max() * _squared_norms(right).max() < 2.0**104:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BLOCK_ROWS)
    )


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Any pivots give exact results, but centroids give thin annuli."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:count].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_pivot(sample, pivots)
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


def search_segment(
    queries: pa.StructArray, members: pa.StructArray, pivot: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in one segment that meet its score threshold (``floor``).

    Each query scans annuli in descending order of upper bound, raises its threshold as it finds
    matches, and stops at the first annulus whose upper bound is below the threshold.
    """
    query_matrix, member_matrix = (
        _to_matrix(side.field("vector"), len(pivot)) for side in (queries, members)
    )
    query_ids = queries.field("id").to_numpy()
    member_ids = members.field("id").to_numpy()
    thresholds = queries.field("floor").to_numpy().copy()
    radii = members.field("distance").to_numpy()
    annulus_rows = np.array_split(
        np.arange(len(member_ids)), min(ANNULI_PER_SEGMENT, len(member_ids))
    )
    squared_norms = _squared_norms(member_matrix)
    annuli = Annuli(
        *np.array(
            [
                (radii[rows[0]], radii[rows[-1]], squared_norms[rows].max())
                for rows in annulus_rows
            ]
        ).T
    )
    upper_bounds = _score_upper_bounds(query_matrix, pivot[None], annuli)
    # Rows: query index within the block, score, and matched id.
    top_k = np.empty((3, 0), np.int64)
    for next_annulus in np.argsort(-upper_bounds, axis=1).T:
        is_active = (
            upper_bounds[np.arange(len(query_matrix)), next_annulus] >= thresholds
        )
        if not is_active.any():
            break
        candidates = [top_k]
        for annulus in np.unique(next_annulus[is_active]):
            query_rows = np.flatnonzero(is_active & (next_annulus == annulus))
            member_rows = annulus_rows[annulus]
            scores = _inner_products(
                query_matrix[query_rows], member_matrix[member_rows]
            )
            row, col = np.nonzero(
                (scores >= thresholds[query_rows, None])
                & (query_ids[query_rows, None] != member_ids[member_rows])
            )
            candidates.append(
                np.stack(
                    [query_rows[row], scores[row, col], member_ids[member_rows[col]]]
                )
            )
        top_k = np.concatenate(candidates, axis=1)
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k]] = top_k[1, ranks == k]
        top_k = top_k[:, ranks <= k]
    query_rows, scores, match_ids = top_k
    variants = queries.field("variant").to_numpy()
    return pa.record_batch(
        {
            "query_id": query_ids[query_rows],
            "variant": variants[query_rows],
            "id": match_ids,
            "score": scores,
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-based vector index. ``segments`` holds the vectors, and the other fields have one entry per pivot."""

    segments: DataFrame
    pivots: np.ndarray
    extents: Annuli
    segment_counts: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vectors_per_pivot: int = VECTORS_PER_PIVOT,
        segment_vectors: int = SEGMENT_VECTORS,
    ) -> "PivotIndex":
        """Index ``(id, vector)`` rows using at most 4,096 pivots, fitted on 32 sampled rows per pivot.

        Rows are deduplicated. A row is dropped if its id, its vector or any component is null,
        or if its squared norm is at least 2^62, where scores could overflow. Shorter vectors are
        zero-padded. Skewed pivots are split across multiple segments of bounded size.
        """
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        num_vectors, width = valid_vectors.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(0))
        ).first()
        num_pivots = min(MAX_PIVOTS, 1 + num_vectors // vectors_per_pivot)
        sample_size = num_pivots * SAMPLES_PER_PIVOT
        sample = (
            valid_vectors.filter(
                pmod(xxhash64("id", "vector"), max(num_vectors, 1)) < sample_size
            )
            .limit(2 * sample_size)
            .toArrow()
        )
        pivots = _fit_pivots(
            _to_matrix(sample["vector"].combine_chunks(), width), num_pivots
        )

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_batches(batches):
                matrix = _to_matrix(block["vector"], width)
                distances = _pivot_distances(matrix, pivots)
                new_columns = [
                    distances.argmin(axis=1),
                    distances.min(axis=1),
                    _squared_norms(matrix),
                ]
                yield pa.record_batch(
                    [*block.columns, *new_columns],
                    ["id", "vector", "pivot", "distance", "square"],
                )

        assigned = valid_vectors.mapInArrow(
            assign_pivots,
            "id long, vector array<bigint>, pivot long, distance double, square double",
        )
        numbered = with_row_number(
            materialize(assigned), ["pivot"], ["distance", "id"], "place"
        )
        extent_aggs = [
            F.min("inner").alias("inner"),
            F.max("outer").alias("outer"),
            F.max("square").alias("square"),
        ]
        segments = materialize(
            numbered.withColumns(
                {"inner": F.col("distance"), "outer": F.col("distance")}
            )
            .groupBy(
                "pivot", floor((F.col("place") - 1) / segment_vectors).alias("segment")
            )
            .agg(
                *extent_aggs,
                sort_array(collect_list(struct("distance", "id", "vector"))).alias(
                    "members"
                ),
            )
        )
        pivot_stats = np.zeros((len(pivots), 4))
        for pivot, *stats in (
            segments.groupBy("pivot").agg(*extent_aggs, F.max("segment") + 1).collect()
        ):
            pivot_stats[pivot] = stats
        return cls(
            segments,
            pivots,
            Annuli(*pivot_stats.T[:3]),
            pivot_stats[:, 3].astype(np.int64),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches ``(query_id, rank, id, score)`` for each query row ``(id, vector)``.

        Ties are broken by the smaller id, and a query never matches its own id. If there are fewer than ``k``
        candidates, all are returned. Query rows are validated like indexed rows, and distinct vectors that share
        an id are searched separately. The result is empty if the queries or index are. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be positive")
        pivots = self.pivots

        @arrow_udf("long")
        def nearest_pivot(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _assign_nearest_pivot(_to_matrix(vectors, pivots.shape[1]), pivots)
            )

        # The variant distinguishes different vectors that share an id.
        new_columns = {"variant": xxhash64("vector"), "home": nearest_pivot("vector")}
        assigned = materialize(_filter_valid_vectors(queries).withColumns(new_columns))
        initial_top_k = materialize(
            _top_k_per_query(
                self._visit(
                    assigned.withColumn("floor", lit(_NO_SCORE_THRESHOLD)),
                    k,
                    at_home=True,
                ),
                k,
            )
        )
        thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "variant", "score AS floor"
        )
        with_thresholds = assigned.join(thresholds, ["id", "variant"], "left")
        with_thresholds = with_thresholds.withColumn(
            "floor", coalesce("floor", lit(_NO_SCORE_THRESHOLD))
        )
        candidates = initial_top_k.drop("rank").unionByName(
            self._visit(with_thresholds, k, at_home=False)
        )
        return _top_k_per_query(candidates, k).select("query_id", "rank", "id", "score")

    def _visit(self, queries: DataFrame, k: int, at_home: bool) -> DataFrame:
        """Search each query's nearest pivot if ``at_home``, else the others whose upper bound meets its threshold."""
        pivots = self.pivots
        extents = self.extents
        segment_counts = self.segment_counts

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_batches(batches):
                upper_bounds = _score_upper_bounds(
                    _to_matrix(block["vector"], pivots.shape[1]), pivots, extents
                )
                is_nearest = block["home"].to_numpy()[:, None] == np.arange(len(pivots))
                should_probe = (
                    (is_nearest == at_home)
                    & (segment_counts > 0)
                    & (upper_bounds >= block["floor"].to_numpy()[:, None])
                )
                query_structs = block.select(
                    ["id", "variant", "floor", "vector"]
                ).to_struct_array()
                for pivot in np.flatnonzero(should_probe.any(axis=0)):
                    pivot_queries = query_structs.filter(should_probe[:, pivot])
                    query_block = pa.ListArray.from_arrays(
                        [0, len(pivot_queries)], pivot_queries
                    )
                    yield pa.record_batch(
                        {
                            "pivot": [pivot],
                            "segments": [segment_counts[pivot]],
                            "queries": query_block,
                        }
                    )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pivot, query_block, members in zip(
                    batch["pivot"].to_numpy(), batch["queries"], batch["members"]
                ):
                    yield search_segment(
                        query_block.values, members.values, pivots[pivot], k
                    )

        join_keys = ["pivot", "segment"]
        num_partitions = get_shuffle_task_count(queries.sparkSession)
        query_blocks = queries.mapInArrow(
            route_queries, f"pivot long, segments long, queries array<{_QUERY_DDL}>"
        )
        query_blocks = query_blocks.withColumn(
            "segment", explode(sequence(lit(0), F.col("segments") - 1))
        )
        # Query blocks are small but expensive to process, so Spark must not coalesce their partitions.
        joined = query_blocks.repartition(num_partitions, *join_keys).join(
            self.segments.hint("merge"), join_keys
        )
        return joined.select("pivot", "queries", "members").mapInArrow(
            search_segments, "query_id long, variant long, id long, score long"
        )

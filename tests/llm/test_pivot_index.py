import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tallyhouse.llm import jobs, pivot_index, sql
from tallyhouse.llm.pivot_index import PivotIndex, quantize, search_segment
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_tuples


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "id long, vector array<bigint>")
    return vectors_df.withColumns(
        dict.fromkeys(["pivot", "score", "rank"], lit("mine"))
    )


def brute_force_top_k(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vector_id)
            for vector_id, vector in rows
            if vector_id != query_id
        )
        neighbors += [
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("scale", [1, 3_000_001])
def test_search_matches_brute_force_with_clusters_varying_norms_and_ties(
    spark, small_pieces, scale
):
    rng = random.Random(scale)
    centroids = [[rng.randint(-200, 200) for _ in range(3)] for _ in range(8)]
    rows = [
        (n, [scale * (x + rng.randint(-15, 15)) + n % 2 for x in centroids[n % 8]])
        for n in range(400)
    ]
    rows += [(n, [scale * x for x in centroids[0]]) for n in range(400, 600)]
    index = PivotIndex.build(
        create_vectors_df(spark, rows), vectors_per_pivot=60, segment_vectors=40
    )
    assert index.segments.agg(F.max(size("members"))).first()[0] <= 40
    assert collect_sorted_tuples(
        index.search(create_vectors_df(spark, rows[::7]), 60)
    ) == brute_force_top_k(rows, rows[::7], 60)


def test_search_prunes_distant_annuli():
    radii = np.arange(1, 1601)
    members = pa.array(
        [{"distance": float(x), "id": x, "vector": [x, 0]} for x in radii.tolist()]
    )
    queries = pa.array(
        [{"id": 0, "variant": 0, "floor": -(1 << 63), "vector": [2000, 0]}]
    )
    with patch.object(
        pivot_index, "_inner_products", wraps=pivot_index._inner_products
    ) as inner_products_spy:
        assert search_segment(queries, members, np.zeros(2), 3)["id"].to_pylist() == [
            1600,
            1599,
            1598,
        ]
    assert inner_products_spy.call_count == 1


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, 5]),
        (5, [2, 2]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (8, [1 << 40, 0])]
    vectors_df = create_vectors_df(spark, valid_rows * 2 + invalid_rows)
    assert collect_sorted_tuples(
        PivotIndex.build(vectors_df).search(vectors_df, 20)
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [2])])
    assert PivotIndex.build(empty_df).search(vectors_df, 3).collect() == []
    assert PivotIndex.build(vectors_df).search(empty_df, 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_overflowing_values(
    spark,
):
    df = spark.createDataFrame(
        [([0.5, -0.001, float("nan"), float("-inf"), None, 3e38],)], "v array<float>"
    )
    assert df.select(quantize("v", 64)).first()[0] == [32, -1, None, None, None, None]


def test_job_matches_reference_sql(spark, sample_dir):
    neighbors_df = jobs.nearest_embeddings(spark, sample_dir)
    assert_same_rows(
        neighbors_df.toArrow(), run_corpus_sql(sql.NEAREST_EMBEDDINGS_SQL, sample_dir)
    )

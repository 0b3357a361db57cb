import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import jobs
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tests.support import read_input_rows, collect_sorted_tuples

UINT64_MASK = (1 << 64) - 1


def compute_reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng, values = random.Random(distance), {0, -1}
    for _ in range(20):
        value, bit_masks = rng.getrandbits(64) - (1 << 63), [
            -1 << 63,
            *(1 << bit for bit in rng.sample(range(63), 8)),
        ]
        values |= {value := value ^ rng.choice(bit_masks) for _ in range(15)}
    pairs_df = find_similar_pairs(
        spark.createDataFrame([(value,) for value in values], "fingerprint long"),
        distance,
    )
    expected = [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_connected_components_on_chain_and_star_graphs_with_few_edges_per_task(
    spark, small_pieces
):
    nodes = random.Random(0).sample(range(-1000, 1000), 260)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:250]),
        *[nodes[-2:]] * 2,
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a long, b long"), edges_per_task=100
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_assigns_group_to_every_edge_case_row(spark):
    rows = [*make_edge_case_rows(), (1, "Two WORDS"), (2, "two\x0bwords")]
    result = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    min_doc_ids = {
        value: min(
            (doc_id for doc_id, other in fingerprints if other == value and doc_id),
            default=None,
        )
        for _, value in fingerprints
    }
    expected = [(doc_id, value, min_doc_ids[value]) for doc_id, value in fingerprints]
    assert sorted(
        ((row[0], row[1] & UINT64_MASK, row[2]) for row in result), key=str
    ) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, small_pieces):
    original = prose(1, 3000)
    rows = [
        *make_edge_case_rows(),
        (None, original),
        (12, original + " Thanks."),
        *((n, original) for n in range(13, 200)),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(str(row.doc_id) for row in deduplicated_rows) == [
        "12",
        "901",
        "904",
        "906",
        "907",
        "907",
        "909",
        "None",
    ]
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"])
        for doc in read_input_rows(sample_dir, "documents")
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in find_connected_components(fingerprints, edges).items()
    ]
    assert edges and collect_sorted_tuples(
        jobs.near_duplicates(spark, sample_dir)
    ) == sorted(expected)

import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit, octet_length

from tallyhouse.llm import jobs
from tallyhouse.llm.flow import Arc, min_cost_flow
from tallyhouse.llm.sharding import ShardedTable, plan_transfers, split_proportionally
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)
from tests.support import read_input_rows, collect_sorted_tuples


def row_size_expr():
    return coalesce(octet_length("text"), lit(0)) + 8


def compute_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def collect_rows_with_size(table):
    return table.read().withColumn("size", row_size_expr()).collect()


@given(st.lists(st.integers(0, 20), min_size=16, max_size=16))
def test_min_cost_flow_finds_optimal_assignment(costs):
    arcs = [
        Arc(("row", n // 4), ("column", n % 4), 1, cost) for n, cost in enumerate(costs)
    ]
    arcs += [
        arc
        for n in range(4)
        for arc in (Arc("from", ("row", n), 1), Arc(("column", n), "to", 1))
    ]
    flows = min_cost_flow(arcs, "from", "to")
    min_cost = min(
        sum(costs[4 * row + column] for row, column in enumerate(assignment))
        for assignment in permutations(range(4))
    )
    assert flows[16:] == [1] * 8
    assert sum(flow * arc.cost for flow, arc in zip(flows, arcs)) == min_cost


@given(
    st.lists(st.integers(0, 1000), max_size=12),
    st.lists(st.integers(1, 5), min_size=1, max_size=12),
)
def test_transfers_fill_every_shard_with_minimal_data_movement(sizes, weights):
    capacities = split_proportionally(sum(sizes), weights)
    transfers = plan_transfers(dict(enumerate(sizes)), capacities)
    assert sum(transfers.values(), Counter()) == Counter(dict(enumerate(capacities)))
    assert sum(
        amounts[source_shard] for source_shard, amounts in transfers.items()
    ) == sum(map(min, sizes, capacities))


def test_transfers_prefer_shards_in_same_site():
    transfers = plan_transfers(
        {0: 30, 1: 10}, [10, 5, 10, 15], site_of=lambda shard: shard % 2
    )
    assert transfers == {0: {0: 10, 2: 10, 3: 10}, 1: {1: 5, 3: 5}}


def test_split_proportionally_rejects_all_zero_weights():
    with pytest.raises(ValueError, match="positive"):
        split_proportionally(10, [0, 0])


def test_reshard_moves_rows_only_to_new_shard_and_is_idempotent(spark, tmp_path):
    create_documents_df(
        spark, ((n, prose(n, 5 + n % 40)) for n in range(900))
    ).write.parquet(str(tmp_path / "in put"))
    four_shard_table = ShardedTable.from_parquet(
        spark, str(tmp_path / "in put")
    ).reshard([1] * 4, row_size_expr(), str(tmp_path / "4"))
    five_shard_table = ShardedTable.load(spark, str(tmp_path / "4")).reshard(
        [1, 1, 1, 1, 2], row_size_expr()
    )
    old_shard_by_id = {
        row.doc_id: row.shard for row in collect_rows_with_size(four_shard_table)
    }
    resharded_rows = collect_rows_with_size(five_shard_table)
    sizes = compute_shard_sizes(resharded_rows)
    assert [sizes[n] / sizes.total() for n in range(5)] == pytest.approx(
        [1 / 6] * 4 + [1 / 3], rel=0.01
    )
    assert {
        row.shard for row in resharded_rows if row.shard != old_shard_by_id[row.doc_id]
    } == {4}
    assert set(four_shard_table.reshard([1] * 4, row_size_expr()).files) == set(
        four_shard_table.files
    )


def test_reshard_preserves_and_balances_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [*make_edge_case_rows(), *[(7, prose(7, 100))] * 1500]
    docs_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["shard", "_metadata", "_place", "_shard"], lit("mine"))
    )
    docs_df.write.parquet(str(tmp_path / "in"))
    table = ShardedTable.from_parquet(spark, str(tmp_path / "in")).reshard(
        [1] * 5, row_size_expr()
    )
    sharded_rows = collect_rows_with_size(table)
    sizes = compute_shard_sizes(sharded_rows).values()
    assert Counter(row[:2] for row in sharded_rows) == Counter(
        rows
    ) and preserves_conflicting_columns(table.read())
    assert {
        (row["_metadata"], row["_place"], row["_shard"]) for row in sharded_rows
    } == {("mine",) * 3}
    assert len(sizes) == 5 and max(sizes) < 1.02 * min(sizes)


def test_reshard_preserves_partition_columns(spark, tmp_path):
    create_documents_df(spark, [(1, "one"), (2, "two")]).write.partitionBy(
        "doc_id"
    ).parquet(str(tmp_path / "in"))
    table = ShardedTable.from_parquet(spark, str(tmp_path / "in")).reshard(
        [1], row_size_expr()
    )
    assert collect_sorted_tuples(table.read(), "doc_id", "text", "shard") == [
        (1, "one", 0),
        (2, "two", 0),
    ]


def test_empty_table(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "in"))
    assert (
        collect_rows_with_size(
            ShardedTable.from_parquet(spark, str(tmp_path / "in")).reshard(
                [1, 1], row_size_expr()
            )
        )
        == []
    )


def test_job_assigns_every_document_to_size_balanced_shards(spark, sample_dir):
    result = jobs.balanced_shards(spark, sample_dir).collect()
    texts = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_input_rows(sample_dir, "documents")
    ]
    assert sorted(row[:3] for row in result) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    sizes = compute_shard_sizes(result)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.upkeep import parquet_folders
from tallyhouse.sources import stored
from tallyhouse.sources.inputs import SchemaMismatchError
from tallyhouse.sources.stored import LoadId, VersionedTable, read_table, write_table
from tests.support import run_with_crashes, collect_sorted_tuples


def collect_ids(df):
    return [row[0] for row in collect_sorted_tuples(df, "id")]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "id div 10")


def test_read_fails_without_committed_version(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_preserves_earlier_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_df = write_table(spark.range(2), str(tmp_path))
    second_df = write_table(first_df.selectExpr("id + 5 AS id"), str(tmp_path))
    assert (collect_ids(first_df), collect_ids(second_df)) == ([0, 1], [5, 6])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_rows_failing_validation_are_not_committed(spark, table):
    def failing_check(df):
        raise ValueError(f"refused {collect_ids(df)}")

    table.replace(spark.range(1))
    with pytest.raises(ValueError, match=r"refused \[5\]"):
        table.replace(spark.range(5, 6), check=failing_check)
    assert collect_ids(table.read()) == [0]


def test_append_is_idempotent_and_returns_latest_load_on_replay(spark, table, tmp_path):
    table.append(spark.range(2), LoadId("feed", 0))
    appended_df = run_with_crashes(
        lambda: table.append(spark.range(9, 11), LoadId("feed", 1))
    )
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert (
        collect_ids(reopened_table.append(spark.range(50, 60), LoadId("feed", 1)))
        == collect_ids(appended_df)
        == [9, 10]
    )
    assert (
        collect_ids(reopened_table.append(spark.range(50, 60), LoadId("feed", 0))) == []
    )
    assert collect_ids(table.read()) == [0, 1, 9, 10]


def test_current_version_is_readable_as_plain_parquet(spark, tmp_path):
    for row_count in range(1, 7):
        write_table(spark.range(row_count), str(tmp_path))
        ((folder,),) = parquet_folders(spark, str(tmp_path)).collect()
        assert spark.read.parquet(folder).count() == row_count


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table.merge(
        spark.sql("SELECT explode(array(1L, 11L, 11L)) AS id, 1 AS n"), sum_by_id
    )
    unaffected_files = table.read([0]).inputFiles()
    VersionedTable(spark, str(tmp_path), "id").merge(
        spark.sql("SELECT explode(array(11L, -25L)) AS id, 1 AS n"), sum_by_id
    )
    assert collect_sorted_tuples(table.read()) == [(-25, 1), (1, 1), (11, 3)]
    assert table.partitions() == {-2, 0, 1}
    assert table.read([0]).inputFiles() == unaffected_files


def test_replace_with_no_rows_clears_partition(spark, table):
    table.replace(spark.range(9, 12))
    table.replace(spark.range(0), partitions=[1])
    assert collect_ids(table.read()) == [9]


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        table.append(spark.sql("SELECT 1 AS id"))


def test_concurrent_write_fails_on_commit_conflict(spark, table, tmp_path):
    def commit_concurrent_write(_):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1))

    with pytest.raises(FileExistsError):
        table.replace(spark.range(5), check=commit_concurrent_write)
    assert collect_ids(read_table(spark, str(tmp_path))) == [0]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, table):
    for start in (0, 1, 2, 10):
        table.append(spark.range(start, start + 1))
    assert table.unused_folders() == []
    table.compact()
    assert collect_ids(table.read()) == [0, 1, 2, 10]
    assert len(table.read().inputFiles()) == 2
    assert [Path(folder).name[:8] for folder in table.unused_folders()] == [
        "00000001",
        "00000002",
        "00000003",
    ]


def test_repeated_appends_auto_compact_and_keep_latest_load_replayable(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_PARTITION", 2)
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), LoadId("feed", batch_id))
    assert (collect_ids(table.read()), len(table.read().inputFiles())) == ([0, 1, 2], 1)
    assert collect_ids(table.append(spark.range(2, 3), LoadId("feed", 2))) == [2]
    compacted_files = set(table.read().inputFiles())
    for batch_id in range(3, 6):
        table.append(spark.range(batch_id, batch_id + 1))
    assert collect_ids(table.read()) == list(range(6))
    assert (
        compacted_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 2
    )

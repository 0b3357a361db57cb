"""Tests for cluster-specific conditions: executor loss and non-local file systems."""

import pytest

from tallyhouse.plans import inspections, outbreak, register, sensors, trackers
from tallyhouse.plans.inspections import sql as inspections_sql
from tallyhouse.plans.sensors import sql as sensors_sql
from tests.support import assert_matches_sql, assert_same_rows


def get_shuffle_ids(tracker):
    return {
        int(shuffle_id)
        for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
    }


@pytest.mark.parametrize(
    "job",
    [
        outbreak.vaccination_coverage,
        outbreak.case_panel_extract,
        register.address_donor_candidates,
        sensors.battery_startup_check,
        trackers.light_baseline_deltas,
    ],
)
def test_salted_shuffles_recompute_deterministically_after_map_output_loss(
    spark, awkward_dir, small_pieces, job
):
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()
    df = job(spark, awkward_dir)
    existing_shuffle_ids = get_shuffle_ids(tracker)
    expected = df.toArrow()
    job_shuffle_ids = get_shuffle_ids(tracker) - existing_shuffle_ids
    for shuffle_id in job_shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    remaining_outputs = sum(map(tracker.getNumAvailableOutputs, job_shuffle_ids))

    assert_same_rows(df.toArrow(), expected)
    assert sum(map(tracker.getNumAvailableOutputs, job_shuffle_ids)) > remaining_outputs


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (inspections.order_report_catch_up, inspections_sql.BACKFILLED_ORDERS),
        (sensors.proximity_alert_outbox, sensors_sql.PROXIMITY_MESSAGES),
    ],
    ids=["reports", "stream"],
)
def test_jobs_run_on_hadoop_only_file_system(spark, awkward_dir, tmp_path, job, query):
    mount_table = job.__name__.replace("_", "")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", f"file://{awkward_dir}"
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri())
    assert_matches_sql(
        job(spark, f"viewfs://{mount_table}/in", f"viewfs://{mount_table}/out/job"),
        query,
        awkward_dir,
    )

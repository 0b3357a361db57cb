"""Check scans and shuffles in physical plans, since run times on small inputs would not reveal their cost."""

import re

import pytest

from tallyhouse.plans import (
    costs,
    films,
    inspections,
    networks,
    outbreak,
    register,
    sensors,
    trackers,
)
from tallyhouse.plans.register.cleaning import deduplicate_sales
from tallyhouse.sources.inputs import read_input
from tests.support import get_physical_plan


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (costs.yearly_cost_schedule, 0),
        (costs.discount_rate_sensitivity, 0),
        (costs.break_even_discount_rate, 0),
        (costs.portfolio_yearly_budget, 1),
        (register.address_split, 0),
        (films.movie_column_profile, 1),
        (films.company_budget_gross_fit, 1),
        (networks.cooccurrence_edges, 2),
        (sensors.battery_startup_check, 1),
        (trackers.tracker_servo_commands, 1),
    ],
    ids=name_of,
)
def test_job_scans_once_avoids_python_udfs_and_limits_shuffles(
    spark, sample_dir, job, shuffles
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange") <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (outbreak.infection_snapshot, "EqualTo(date,2024-06-30"),
        (outbreak.vaccination_coverage, "IsNotNull(continent)"),
        (sensors.jump_alerts, "EqualTo(metric,distance)"),
        (trackers.light_baseline_deltas, "EqualTo(phase,sweep)"),
        (networks.signed_score_answered, "EqualTo(sheet,all_ranks)"),
    ],
    ids=name_of,
)
def test_filter_is_pushed_down_to_scan(spark, sample_dir, job, pushed):
    assert pushed in get_physical_plan(job(spark, sample_dir))


def test_thickness_check_prunes_scan_to_five_of_105_columns(spark, sample_dir):
    plan = get_physical_plan(inspections.covering_thickness_check(spark, sample_dir))
    assert re.search(r"FileScan parquet \[(entry.*?)\]", plan)[1].count("#") == 5


def test_sales_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        deduplicate_sales(read_input(spark, sample_dir, "property_sales"))
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_coverage_samples_each_panel_once_and_joins_once_under_skew(
    spark, awkward_dir, small_pieces
):
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.sparkContext.setJobDescription("skewed coverage")
    coverage_df = outbreak.vaccination_coverage(spark, awkward_dir)
    coverage_df.collect()
    spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList()
    coverage_executions = [
        execution
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == "skewed coverage"
    ]
    scanned_tables = [
        set(re.findall(r"daily_(\w+)\.parquet", execution.physicalPlanDescription()))
        for execution in coverage_executions
    ]
    assert "_slice" in get_physical_plan(coverage_df)
    assert list(filter(None, scanned_tables)) == [
        {"cases"},
        {"vaccinations"},
        {"cases", "vaccinations"},
    ]


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_coverage_view_limits_shuffles_without_skew(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_final_plan(outbreak.vaccination_coverage_view(session, sample_dir)).count(
            "- Exchange"
        )
        <= 3
    )


def test_coverage_view_can_split_skewed_location_across_tasks(
    spark, awkward_dir, small_pieces
):
    plan = get_final_plan(outbreak.vaccination_coverage_view(spark, awkward_dir))
    assert re.search(r"windowspecdefinition\(location#\d+, day#", plan)
    assert re.search(r"SortMergeJoin \[location#\d+, date#", plan)


def test_cleaning_summary_fills_addresses_with_single_join(spark, sample_dir):
    assert (
        get_physical_plan(register.property_cleaning_summary(spark, sample_dir)).count(
            "Join"
        )
        == 1
    )

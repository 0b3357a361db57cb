import shutil
from datetime import UTC, date, datetime
from unittest.mock import patch

import pytest

from tallyhouse.plans import inspections
from tallyhouse.plans.inspections import sql
from tallyhouse.plans.inspections.orders import REPORT_COLUMNS
from tallyhouse.plans.inspections.verdict_model import VERDICTS
from tallyhouse.sources import reports
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.reports import read_reports
from tallyhouse.sources.schemas import INSPECTIONS, LIMIT_COLUMNS
from tallyhouse.sources.stored import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    append_input_rows,
    parametrize_jobs,
    read_input_rows,
    run_with_crashes,
    collect_sorted_tuples,
)


def make_staging_row(sheet_id, row_no, *cells):
    return {
        "sheet_id": sheet_id,
        "row_no": row_no,
        "saved_at": datetime(2024, 6, 3, tzinfo=UTC),
        "cells": cells,
    }


def read_report_files(root):
    return {
        path: path.read_bytes()
        for path in root.rglob("part-*.csv")
        if "_drafts" not in path.parts
    }


@parametrize_jobs(
    {
        inspections.inspection_append: sql.APPENDED_RECORDS,
        inspections.inspection_number_and_append: sql.NUMBERED_RECORDS,
        inspections.inspection_staging_rejects: sql.REJECTED_ROWS,
        inspections.next_entry_id: sql.NEXT_ENTRY,
        inspections.assign_entry_ids: sql.ASSIGNED_ENTRIES,
        inspections.apply_spec_limits: sql.EFFECTIVE_LIMITS,
        inspections.covering_thickness_check: sql.THICKNESS_CHECKS,
        inspections.spec_limit_violations: sql.LIMIT_VIOLATIONS,
        inspections.unmatched_spec_keys: sql.UNMATCHED_SPEC_KEYS,
        inspections.spec_conformance_summary: sql.CONFORMANCE_SUMMARY,
        inspections.project_pick_list: sql.PROJECT_NAMES,
        inspections.task_pick_list: sql.PROJECT_TASKS,
        inspections.order_report_routing: sql.ORDER_ROUTES,
        inspections.order_report_rows: sql.REPORT_ROWS,
        inspections.order_report_catch_up: sql.BACKFILLED_ORDERS,
        inspections.inspection_report: sql.DELIVERED_ORDERS,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


def test_declared_schema_matches_stored_column_order(spark, sample_dir):
    assert spark.read.parquet(f"{sample_dir}/inspections.parquet").dtypes == list(
        INSPECTIONS.items()
    )
    assert (len(INSPECTIONS), len(REPORT_COLUMNS), len(LIMIT_COLUMNS)) == (105, 71, 13)


def test_new_sheets_are_validated_against_previously_appended_records(spark, tmp_path):
    data_dir = append_input_rows(tmp_path / "in", "inspections", [{"entry": 1}])
    output_dir = f"{tmp_path}/out"
    append_input_rows(
        data_dir,
        "inspection_staging",
        [
            make_staging_row(5, 1, "Entry"),
            make_staging_row(5, 2, "2"),
            make_staging_row(5, 3, " +2"),
        ],
    )
    inspections.inspection_append(spark, data_dir, output_dir)
    append_input_rows(
        data_dir,
        "inspection_staging",
        [
            make_staging_row(4, 2, "2"),
            make_staging_row(4, 3, "3"),
            make_staging_row(4, 4, "", "P"),
        ],
    )

    assert collect_sorted_tuples(
        inspections.inspection_append(spark, data_dir, output_dir), "entry"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(
        read_table(spark, f"{output_dir}/rejected_rows"), "sheet_id", "row_no", "reason"
    ) == [
        (4, 2, "entry_exists"),
        (4, 4, "missing_entry"),
        (5, 3, "entry_repeated"),
    ]


def test_late_arriving_records_are_copied_and_override_staged_rows(spark, tmp_path):
    def append_and_run(entry_ids, staging_rows):
        append_input_rows(
            tmp_path / "in",
            "inspections",
            ({"entry": entry, "project": "stored"} for entry in entry_ids),
        )
        data_dir = append_input_rows(
            tmp_path / "in", "inspection_staging", staging_rows
        )
        appended_df = run_with_crashes(
            lambda: inspections.inspection_append(spark, data_dir, f"{tmp_path}/out")
        )
        return (
            dict(collect_sorted_tuples(appended_df, "entry", "project")),
            appended_df.count(),
        )

    append_and_run(
        [1],
        [make_staging_row(1, 2, "2", "staged"), make_staging_row(1, 3, "3", "staged")],
    )
    expected = {1: "stored", 2: "staged", 3: "staged", 7: "stored", 8: "stored"}
    assert append_and_run([7, 8], [make_staging_row(2, 2, "7", "staged")]) == (
        expected,
        5,
    )
    assert append_and_run([2], []) == (expected | {2: "stored"}, 5)
    rejected_df = read_table(spark, f"{tmp_path}/out/rejected_rows").selectExpr(
        "sheet_id", "reason", "cells[1]"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (1, "entry_exists", "staged"),
        (2, "entry_exists", "staged"),
    ]


def test_blank_entries_are_assigned_stable_ids_above_current_max(spark, tmp_path):
    def number_and_append():
        records_df = inspections.inspection_number_and_append(
            spark, data_dir, f"{tmp_path}/out"
        )
        return collect_sorted_tuples(records_df, "entry", "origin", "filled_fields")

    invalid_date_row = make_staging_row(1, 3, " ", *[""] * 8, "2024-02-30")
    rows = [
        make_staging_row(1, 1, "", "Project"),
        make_staging_row(1, 2, " 9 "),
        invalid_date_row,
        make_staging_row(1, 4, "", " "),
        make_staging_row(2, 2, None, "P"),
    ]
    append_input_rows(tmp_path / "in", "inspections", [{"entry": 5, "project": ""}])
    data_dir = append_input_rows(tmp_path / "in", "inspection_staging", rows * 2)
    assert collect_sorted_tuples(inspections.assign_entry_ids(spark, data_dir)) == [
        (1, 3, 10),
        (2, 2, 11),
    ]
    inspections.inspection_append(spark, data_dir, f"{tmp_path}/out")

    expected = [(5, "stored", 2), (9, "staged", 1), (11, "numbered", 2)]
    assert run_with_crashes(number_and_append) == expected
    append_input_rows(
        data_dir, "inspection_staging", [make_staging_row(0, 2, "", "P", "B")]
    )
    assert number_and_append() == [*expected, (12, "numbered", 3)]
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/rejected_rows"), "row_no", "reason"
    ) == [(3, "bad_cell")]


def test_spec_limit_violations_at_boundary_values(spark, tmp_path):
    diameter_suffixes = ("min", "max", "point_3", "average")
    min_checks = [
        *(
            (f"{part}_od_min_limit", f"{part}_od_{suffix}")
            for part in ("conductor", "overall")
            for suffix in diameter_suffixes
        ),
        *(
            (f"{layer}_min_limit", f"{layer}_min")
            for layer in ("shield", "xlpe", "tracking", "xlpe_tracking")
        ),
        ("covering_min_limit", "xlpe_tracking_min"),
    ]
    max_checks = [
        *(
            (f"{part}_od_max_limit", f"{part}_od_{suffix}")
            for part in ("conductor", "overall")
            for suffix in diameter_suffixes
        ),
        *(
            (f"xlpe_elongation_{grade}_limit", "xlpe_elongation_average")
            for grade in ("ums", "dnms")
        ),
        *(
            (f"tracking_elongation_{grade}_limit", "tracking_elongation_average")
            for grade in ("ums", "dnms")
        ),
    ]
    measurements = [
        {limit: 100.0, field: value}
        for limit, field in min_checks + max_checks
        for value in (99.0, 100.0, 101.0)
    ]
    append_input_rows(
        tmp_path,
        "inspections",
        (fields | {"entry": entry} for entry, fields in enumerate(measurements)),
    )
    violations_df = inspections.spec_limit_violations(
        spark, append_input_rows(tmp_path, "spec_limits", [])
    )
    expected = [
        *((*check, value) for check in min_checks for value in (99, 100)),
        *((*check, 101) for check in max_checks),
    ]
    assert {limit for limit, _, _ in expected} == set(LIMIT_COLUMNS)
    assert collect_sorted_tuples(
        violations_df, "limit_name", "field_name", "measured"
    ) == sorted(expected)


def test_thickness_must_exceed_first_matching_limit(spark, tmp_path):
    spec_key = {"cable_description": "Câble", "customer": "c"}
    specs = [
        spec_key | {"spec_no": spec_no, "xlpe_tracking_min_limit": limit}
        for spec_no, limit in [(2, 1.0), (1, 135.0)]
    ]
    measurements = [
        ("CÂBLE", 136.0),
        ("câble", 135.0),
        ("câble", float("nan")),
        ("câble ", 130.0),
        ("câble", 125.0),
    ]
    common_fields = {
        "customer": "C",
        "xlpe_tracking_min_limit": 120.0,
        "testing_completed": date(2024, 2, 29),
    }
    records = (
        common_fields
        | {
            "entry": entry,
            "cable_description": description,
            "xlpe_tracking_min": thickness,
        }
        for entry, (description, thickness) in enumerate(measurements)
    )
    append_input_rows(tmp_path, "inspections", records)
    data_dir = append_input_rows(tmp_path, "spec_limits", specs)
    checks = collect_sorted_tuples(
        inspections.covering_thickness_check(spark, data_dir),
        "entry",
        "min_limit",
        "passed",
    )
    assert checks == [
        (0, 135, True),
        (1, 135, False),
        (2, 135, False),
        (3, 120, True),
        (4, 135, False),
    ]
    assert collect_sorted_tuples(
        inspections.spec_conformance_summary(spark, data_dir)
    ) == [(None, date(2024, 2, 1), 5, 4, 2, 50, -10)]


def write_order_inputs(data_dir, orders):
    records = (
        {"entry": n, "project": project, "overall_task": task}
        for n, (project, task) in enumerate(orders)
    )
    append_input_rows(data_dir, "inspections", records)
    append_input_rows(data_dir, "inspection_staging", [])
    return append_input_rows(
        data_dir, "report_routes", [{"project": "P", "destination": "to/[P]"}]
    )


def test_routes_orders_and_writes_reports_only_for_selected_orders(spark, tmp_path):
    data_dir = write_order_inputs(
        tmp_path / "in",
        [("P", "1"), ("P", "1"), ("P", " "), ("p", "1"), ("p", ""), (None, None)],
    )
    assert collect_sorted_tuples(inspections.order_report_routing(spark, data_dir)) == [
        (None, None, "-", "missing_task", None, 1),
        ("P", " ", "P- ", "ok", "to/[P]", 1),
        ("P", "1", "P-1", "ok", "to/[P]", 2),
        ("p", "", "p-", "missing_task", None, 1),
        ("p", "1", "p-1", "unknown_project", None, 1),
    ]
    selected_orders = [("P", "1"), ("P", "1"), ("P", "2"), ("p", "1"), (None, None)]
    selected_df = spark.createDataFrame(
        selected_orders, "project string, overall_task string"
    )
    assert collect_sorted_tuples(
        inspections.file_orders(spark, data_dir, selected_df, f"{tmp_path}/out")
    ) == [
        (None, None, "missing_task", None, 1, 0),
        ("P", " ", "not_chosen", None, 1, 0),
        ("P", "1", "filed", "to/[P]", 2, 2),
        ("P", "2", "no_records", None, 0, 0),
        ("p", "", "not_chosen", None, 1, 0),
        ("p", "1", "unknown_project", None, 1, 0),
    ]
    assert len(read_report_files(tmp_path / "out")) == 1


def test_exports_are_read_back_once_unless_report_is_deleted(
    spark, tmp_path, monkeypatch
):
    def run_and_count_export_reads():
        with patch.object(
            reports, "_read_folders", wraps=reports._read_folders
        ) as read_spy:
            result_df = inspections.order_report_catch_up(
                spark, data_dir, str(tmp_path)
            )
        assert (
            collect_sorted_tuples(result_df, "report_rows") == [(1,)] * 12
            and len(read_report_files(tmp_path / "reports")) == 12
        )
        return read_spy.call_count

    monkeypatch.setattr(reports, "REPORTS_PER_EXPORT", 5)
    data_dir = write_order_inputs(
        tmp_path / "in", [("P", str(task)) for task in range(12)]
    )
    assert run_and_count_export_reads() == 3
    assert run_and_count_export_reads() == 0
    shutil.rmtree(min(read_report_files(tmp_path / "reports")).parent)
    assert run_and_count_export_reads() == 2


def test_apply_spec_limits_preserves_non_limit_columns(spark, awkward_dir, tmp_path):
    inspections.apply_spec_limits(spark, awkward_dir, str(tmp_path))
    stored_df = read_table(spark, f"{tmp_path}/inspections")
    original_df = read_input(spark, awkward_dir, "inspections")
    assert stored_df.columns == [*INSPECTIONS, "spec_no"]
    assert_same_rows(
        stored_df.drop("spec_no", *LIMIT_COLUMNS).toArrow(),
        original_df.drop(*LIMIT_COLUMNS).toArrow(),
    )


def test_report_pipeline_recovers_from_crashes_without_modifying_delivered_reports(
    spark, awkward_dir, tmp_path
):
    report_dir = tmp_path / "share" / "reports"
    original_move = Folder.move

    def run_job():
        return inspections.inspection_report(
            spark, awkward_dir, f"{tmp_path}/tables", report_dir=str(report_dir)
        )

    def crash_after_first_destination(directory, source, target):
        if source.startswith("_drafts/") and read_report_files(report_dir):
            raise Stopped(source)
        original_move(directory, source, target)

    with patch.object(Folder, "move", crash_after_first_destination), pytest.raises(
        Stopped, match="_drafts"
    ):
        run_with_crashes(run_job)
    delivered_files = read_report_files(report_dir)

    assert_matches_sql(run_job(), sql.DELIVERED_ORDERS, awkward_dir)
    assert (
        delivered_files
        and delivered_files.items() < read_report_files(report_dir).items()
    )
    assert list(report_dir.parent.iterdir()) == [report_dir]
    rejected_df = read_table(spark, f"{tmp_path}/tables/rejected_rows").drop("cells")
    assert_matches_sql(rejected_df, sql.REJECTED_ROWS, awkward_dir)


def test_reports_are_written_to_destination_with_report_columns(spark, tmp_path):
    record = {
        "entry": 1,
        "project": "P",
        "overall_task": "T/1",
        "footage": 0.1,
        "comments": 'a,\n"b"',
    }
    append_input_rows(
        tmp_path / "in",
        "inspections",
        [record | {"testing_completed": date(2020, 2, 29)}],
    )
    data_dir = append_input_rows(
        tmp_path / "in",
        "report_routes",
        [{"project": "P", "destination": "2020/P one"}],
    )

    inspections.order_report_catch_up(spark, data_dir, str(tmp_path))

    (path,) = read_report_files(tmp_path / "reports" / "2020" / "P one")
    assert path.parent.name.startswith("report=P-T_1-")
    written_df = read_reports(spark, f"{tmp_path}/reports", REPORT_COLUMNS).drop(
        "report"
    )
    assert_same_rows(
        written_df.toArrow(),
        inspections.order_report_rows(spark, data_dir).drop("destination").toArrow(),
    )


def test_report_rows_can_be_filtered_to_selected_orders(spark, awkward_dir):
    selected_df = spark.sql(
        "SELECT 'Q41-100' AS project, explode(array('T1', 'T1', '')) AS overall_task"
    )
    expected_sql = f"{sql.REPORT_ROWS} AND project = 'Q41-100' AND overall_task = 'T1'"
    assert_matches_sql(
        inspections.order_report_rows(spark, awkward_dir, selected_df),
        expected_sql,
        awkward_dir,
    )


def test_verdict_model_beats_always_pass_baseline(spark, large_sample_dir, tmp_path):
    predictions_df = inspections.inspection_verdict_model(
        spark, large_sample_dir, str(tmp_path)
    )
    labelled = predictions_df.dropna().toPandas()
    assert (labelled["predicted_verdict"] != labelled["label"]).sum() < 0.6 * (
        labelled["label"] != "Pass"
    ).sum()
    reloaded_df = inspections.predict_with_verdict_model(
        spark, large_sample_dir, f"{tmp_path}/model"
    )
    assert set(predictions_df.collect()) < set(reloaded_df.collect())


def test_verdict_model_scores_every_recent_or_unfinished_record(spark, data_dir):
    expected_entries = [
        row["entry"]
        for row in read_input_rows(data_dir, "inspections")
        if (row["testing_completed"] or date.max) >= date(2023, 10, 1)
    ]
    predictions = inspections.inspection_verdict_model(spark, data_dir).collect()
    assert sorted(row.entry for row in predictions) == sorted(expected_entries)
    assert all(
        row.predicted_verdict in VERDICTS and row.label in [None, *VERDICTS]
        for row in predictions
    )


@pytest.mark.parametrize(
    ("past_verdict", "expected"), [("pending", "Pass"), (" ums ", "UMS")]
)
def test_holdout_verdicts_do_not_leak_into_training(
    spark, tmp_path, past_verdict, expected
):
    past_row = {
        "entry": 0,
        "verdict": past_verdict,
        "testing_completed": date(2023, 9, 30),
    }
    holdout_rows = [{"entry": entry, "verdict": "dnms"} for entry in range(1, 50)]
    predictions_df = inspections.inspection_verdict_model(
        spark, append_input_rows(tmp_path, "inspections", [past_row, *holdout_rows])
    )
    assert set(collect_sorted_tuples(predictions_df, "label", "predicted_verdict")) == {
        ("DNMS", expected)
    }

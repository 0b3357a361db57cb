import os
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from tallyhouse.operators.skew import ROWS_PER_SPLIT_CONF
from tallyhouse.plans import outbreak
from tallyhouse.plans.outbreak import sql
from tallyhouse.sources.inputs import SchemaMismatchError
from tallyhouse.sources.stored import read_table
from tests.support import (
    assert_matches_sql,
    append_input_rows,
    parametrize_jobs,
    run_sql,
    run_with_crashes,
    collect_sorted_tuples,
)


def case(day, **fields):
    return {
        "continent": "North",
        "location": "A",
        "date": day,
        "loaded_at": day,
        "population": 20.0,
        **fields,
    }


def make_vaccination_row(day, count, **fields):
    return {
        "location": "A",
        "date": day,
        "loaded_at": day,
        "new_vaccinations": count,
        **fields,
    }


def panels(data_dir, cases, vaccinations):
    append_input_rows(data_dir, "daily_cases", cases)
    return append_input_rows(data_dir, "daily_vaccinations", vaccinations)


MARCH, APRIL, MAY, JUNE = (datetime(2024, month, 1) for month in (3, 4, 5, 6))


@parametrize_jobs(
    {
        outbreak.case_panel_extract: sql.CASE_PANEL_EXTRACT,
        outbreak.case_fatality_rate: sql.CASE_FATALITY_RATE,
        outbreak.infection_rate: sql.INFECTION_RATE,
        outbreak.infection_snapshot: sql.INFECTION_SNAPSHOT,
        outbreak.death_snapshot: sql.DEATH_SNAPSHOT,
        outbreak.peak_infection_rate: sql.PEAK_INFECTION_RATE,
        outbreak.continent_peak_deaths: sql.CONTINENT_PEAK_DEATHS,
        outbreak.global_totals: sql.GLOBAL_TOTALS,
        outbreak.daily_global_totals: sql.DAILY_GLOBAL_TOTALS,
        outbreak.vaccination_coverage: sql.VACCINATION_COVERAGE,
        outbreak.vaccination_coverage_table: sql.TYPED_RUNNING_VACCINATIONS,
        outbreak.vaccination_coverage_view: sql.RUNNING_VACCINATIONS,
        outbreak.vaccination_coverage_refresh: sql.VACCINATION_COVERAGE,
        outbreak.case_panel_upsert: sql.CURRENT_CASE_PANEL,
        outbreak.panel_import_check: sql.PANEL_IMPORT_CHECK,
        outbreak.continent_daily_totals_stream: sql.CONTINENT_DAILY_TOTALS,
        outbreak.outbreak_report_run: sql.REPORT_ROW_COUNTS,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


@pytest.mark.parametrize(
    ("job", "query", "order"),
    [
        (outbreak.case_panel_extract, sql.CASE_PANEL_EXTRACT, ["location", "date"]),
        (outbreak.infection_rate, sql.INFECTION_RATE, ["location", "date"]),
        (outbreak.case_fatality_rate, sql.CASE_FATALITY_RATE, ["location", "date"]),
        (outbreak.infection_snapshot, sql.INFECTION_SNAPSHOT, ["percentage"]),
        (outbreak.death_snapshot, sql.DEATH_SNAPSHOT, ["percentage"]),
        (outbreak.peak_infection_rate, sql.PEAK_INFECTION_RATE, ["percentage"]),
        (outbreak.continent_peak_deaths, sql.CONTINENT_PEAK_DEATHS, ["peak_deaths"]),
        (outbreak.daily_global_totals, sql.DAILY_GLOBAL_TOTALS, ["date"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_is_sorted(spark, sample_dir, job, query, order):
    actual = job(spark, sample_dir).toArrow()
    expected = run_sql(query, sample_dir)
    assert actual.select(order).to_pylist() == expected.select(order).to_pylist()


def test_running_total_starts_null_and_is_equal_for_tied_dates(spark, tmp_path):
    vaccinations = [
        make_vaccination_row(MARCH, None),
        make_vaccination_row(APRIL, "10"),
        make_vaccination_row(MAY, "5"),
        make_vaccination_row(MAY, " 7 "),
        make_vaccination_row(JUNE, "n/a"),
    ]
    coverage_df = outbreak.vaccination_coverage(
        spark, panels(tmp_path, map(case, [MARCH, APRIL, MAY, JUNE]), vaccinations)
    )
    assert collect_sorted_tuples(coverage_df, "date", "running_vaccinations") == [
        (MARCH, None),
        (APRIL, 10),
        (MAY, 22),
        (MAY, 22),
        (JUNE, 22),
    ]
    assert collect_sorted_tuples(coverage_df, "percentage")[-1] == pytest.approx((110,))


def test_location_and_run_date_are_configurable(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path,
        "daily_cases",
        [case(MAY, location="50% Isle"), case(JUNE, location="50 Isle")],
    )
    assert collect_sorted_tuples(
        outbreak.infection_rate(spark, data_dir, location="0% i"), "date"
    ) == [(MAY,)]
    assert collect_sorted_tuples(
        outbreak.infection_snapshot(spark, data_dir, date(2024, 6, 2)), "location"
    ) == [("50 Isle",)]


def test_typed_table_quarantines_overflowing_rows_and_is_never_recreated(
    spark, tmp_path
):
    long_name = "x" * 256
    cases = [case(MAY, population=2.5), case(JUNE), case(MAY, location=long_name)]
    vaccinations = [
        make_vaccination_row(MAY, "1"),
        *[make_vaccination_row(JUNE, "9" * 15)] * 10_000,
        make_vaccination_row(MAY, "1", location=long_name),
    ]
    data_dir = panels(tmp_path / "in", cases, vaccinations)
    output_dir = os.path.relpath(tmp_path / "out")

    coverage_df = outbreak.vaccination_coverage_table(
        spark, data_dir, output_dir, "typed_coverage"
    )

    assert collect_sorted_tuples(coverage_df) == [
        ("North", "A", MAY, Decimal(3), Decimal(1), Decimal(1))
    ]
    assert list((tmp_path / "out" / "coverage").glob("*.parquet"))
    rejected_counts_df = (
        read_table(spark, f"{output_dir}/unfit_rows").groupBy("unfit_column").count()
    )
    assert collect_sorted_tuples(rejected_counts_df) == [
        ("location", 1),
        ("running_vaccinations", 10_000),
    ]
    with pytest.raises(FileExistsError):
        outbreak.vaccination_coverage_table(
            spark, data_dir, str(tmp_path / "elsewhere"), "typed_coverage"
        )
    with pytest.raises(FileExistsError):
        outbreak.vaccination_coverage_table(spark, data_dir, output_dir, "another_name")


@pytest.mark.parametrize("temporary", [True, False])
def test_view_includes_rows_appended_after_creation(spark, tmp_path, temporary):
    view_name = f"live_coverage_{temporary}"
    data_dir = panels(tmp_path, [case(JUNE)], [make_vaccination_row(JUNE, "2")])
    assert (
        outbreak.vaccination_coverage_view(
            spark, data_dir, view_name, temporary
        ).count()
        == 1
    )
    panels(tmp_path, [case(MAY)], [make_vaccination_row(MAY, "3")])
    assert collect_sorted_tuples(
        spark.table(view_name), "date", "running_vaccinations"
    ) == [(MAY, 3), (JUNE, 5)]


@pytest.mark.parametrize(
    ("piece_rows", "max_heavy"),
    [(100, 10), (1, 10), (1, 1)],
    ids=["none", "all", "one"],
)
def test_view_joins_edge_cases_consistently_regardless_of_skew(
    spark, tmp_path, piece_rows, max_heavy
):
    noon = APRIL.replace(hour=12)
    cases = [
        *map(case, [None, MARCH, APRIL, APRIL, noon, JUNE]),
        case(MAY, continent=None),
    ]
    cases += [
        case(MAY, location=None),
        case(APRIL, location=""),
        case(MAY, location=""),
    ]
    vaccinations = [
        make_vaccination_row(None, "900"),
        make_vaccination_row(MARCH, "n/a"),
        make_vaccination_row(APRIL, " 2"),
        make_vaccination_row(APRIL, "3"),
        make_vaccination_row(noon, "-1"),
    ]
    vaccinations += [
        make_vaccination_row(MAY, "500"),
        make_vaccination_row(JUNE, None),
        make_vaccination_row(MAY, "7", location=None),
        make_vaccination_row(MAY, "", location=""),
    ]
    session = spark.newSession()
    session.conf.set(ROWS_PER_SPLIT_CONF, piece_rows)
    with patch("tallyhouse.plans.outbreak.coverage.MAX_PIECES", max_heavy):
        view_df = outbreak.vaccination_coverage_view(
            session, panels(tmp_path, cases, vaccinations)
        )
    assert collect_sorted_tuples(
        view_df, "location", "date", "new_vaccinations", "running_vaccinations"
    ) == [
        ("", MAY, "", 0),
        ("A", MARCH, "n/a", None),
        *[("A", APRIL, " 2", 10)] * 2,
        *[("A", APRIL, "3", 10)] * 2,
        ("A", noon, "-1", 9),
        ("A", JUNE, None, 9),
    ]


def test_refresh_updates_later_totals_without_rewriting_earlier_months_or_other_locations(
    spark, tmp_path
):
    def refresh(*import_dates):
        return outbreak.vaccination_coverage_refresh(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", import_dates
        )

    panels(
        tmp_path / "in",
        map(case, [MARCH, MAY, JUNE]),
        [make_vaccination_row(MARCH, "1"), make_vaccination_row(JUNE, "100")],
    )
    panels(
        tmp_path / "in",
        [case(JUNE, location="B")],
        [make_vaccination_row(JUNE, "500", location="B")],
    )
    initial_files = set(refresh().inputFiles())
    panels(
        tmp_path / "in",
        [],
        [make_vaccination_row(MAY, "10", loaded_at=JUNE.replace(microsecond=1))],
    )

    coverage_df = run_with_crashes(refresh)

    assert collect_sorted_tuples(coverage_df, "date", "running_vaccinations") == [
        (MARCH, 1),
        (MAY, 11),
        (JUNE, 111),
        (JUNE, 500),
    ]
    written_df = spark.read.parquet(*set(coverage_df.inputFiles()) - initial_files)
    assert set(collect_sorted_tuples(written_df, "location", "date")) == {
        ("A", MAY),
        ("A", JUNE),
    }
    assert set(refresh(date(2024, 4, 1)).inputFiles()) == set(coverage_df.inputFiles())


def test_refresh_includes_late_rows_for_already_applied_imports(spark, tmp_path):
    def refresh_and_get_totals(subdir, cases, vaccinations):
        data_dir = panels(tmp_path / subdir, cases, vaccinations)
        outbreak.vaccination_coverage_refresh(spark, data_dir, f"{tmp_path}/out", ())
        return sorted(
            row.running_vaccinations
            for row in outbreak.stored_coverage(spark, f"{tmp_path}/out").collect()
        )

    assert refresh_and_get_totals(
        "growing",
        [case(MARCH), case(APRIL), case(MAY)],
        [make_vaccination_row(APRIL, "1")],
    ) == [1]
    assert refresh_and_get_totals(
        "growing",
        [],
        [make_vaccination_row(MAY, "5"), make_vaccination_row(APRIL, "1")],
    ) == [2, 2, 7]
    assert refresh_and_get_totals(
        "one import", [], [make_vaccination_row(MARCH, "10")]
    ) == [10, 12, 12, 17]


def test_upsert_keeps_entire_latest_row_and_breaks_ties_by_greatest_value(
    spark, tmp_path
):
    july = datetime(2024, 7, 1)
    corrected_rows = [
        case(MAY, total_cases=9.0, new_deaths="1"),
        case(MAY, total_cases=2.0, loaded_at=july),
    ]
    tied_rows = [
        case(JUNE, total_cases=float("nan")),
        *(case(JUNE, total_cases=3.0, new_deaths=n) for n in ("10", "9")),
    ]
    panel_df = outbreak.case_panel_upsert(
        spark, append_input_rows(tmp_path, "daily_cases", corrected_rows + tied_rows)
    )
    assert collect_sorted_tuples(panel_df, "date", "total_cases", "new_deaths") == [
        (MAY, 2, None),
        (JUNE, 3, "9"),
    ]


def test_import_check_counts_duplicate_dates_unmatched_dates_and_invalid_values(
    spark, tmp_path
):
    cases = [
        case(MARCH, total_deaths="1,204", new_deaths="12.0"),
        case(APRIL, new_deaths=" "),
        case(APRIL),
    ]
    vaccinations = [
        make_vaccination_row(APRIL, " +7"),
        make_vaccination_row(MAY, "n/a"),
        make_vaccination_row(MAY, "n/a"),
        make_vaccination_row(JUNE, None, location="a"),
    ]
    report_df = outbreak.panel_import_check(
        spark, panels(tmp_path, cases, vaccinations)
    )
    assert collect_sorted_tuples(report_df) == [
        ("A", 3, 3, 2, 1, 1, 4),
        ("a", 0, 1, 0, 0, 1, 0),
    ]


def test_initial_refresh_recovers_from_crashes(spark, awkward_dir, tmp_path):
    coverage_df = run_with_crashes(
        lambda: outbreak.vaccination_coverage_refresh(spark, awkward_dir, str(tmp_path))
    )
    assert_matches_sql(coverage_df, sql.VACCINATION_COVERAGE, awkward_dir)


def test_upsert_is_idempotent_and_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    run_with_crashes(
        lambda: outbreak.case_panel_upsert(
            spark, awkward_dir, str(tmp_path), [date(2024, 5, 1)]
        )
    )
    panel_df = outbreak.case_panel_upsert(spark, awkward_dir, str(tmp_path), ())
    assert_matches_sql(panel_df, sql.CURRENT_CASE_PANEL, awkward_dir)


def test_rerun_overwrites_reports(spark, awkward_dir, tmp_path):
    run_with_crashes(
        lambda: outbreak.outbreak_report_run(
            spark, awkward_dir, str(tmp_path), location="Åland"
        )
    )
    counts_df = outbreak.outbreak_report_run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(counts_df, sql.REPORT_ROW_COUNTS, awkward_dir)
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/infection_rate"), sql.INFECTION_RATE, awkward_dir
    )


def test_report_run_writes_nothing_on_schema_mismatch(spark, tmp_path):
    data_dir = append_input_rows(tmp_path / "in", "daily_cases", [case(MAY)])
    spark.sql("SELECT 'A' AS location, 5 AS new_vaccinations").write.parquet(
        f"{data_dir}/daily_vaccinations.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="date is missing; new_vaccinations is int, not string",
    ):
        outbreak.outbreak_report_run(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

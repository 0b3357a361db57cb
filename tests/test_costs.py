import math

import pytest

from tallyhouse.plans import costs
from tallyhouse.plans.costs import sql
from tallyhouse.plans.costs.model import STANDARD_ASSUMPTIONS
from tallyhouse.sources.stored import read_table
from tests.support import append_input_rows, parametrize_jobs, collect_sorted_tuples


def make_scenario(scenario_id, **overrides):
    size_fields = {
        "pot_candidates": 100_000.0,
        "mean_length": 350.0,
        "replacement_cost": 30.0,
    }
    return {
        "scenario_id": scenario_id,
        **size_fields,
        **STANDARD_ASSUMPTIONS,
        **overrides,
    }


@parametrize_jobs(
    {
        costs.standard_cost_model: sql.STANDARD_COSTS,
        costs.scenario_cost_model: sql.SCENARIO_COSTS,
        costs.yearly_cost_schedule: sql.YEARLY_COSTS,
        costs.portfolio_yearly_budget: sql.YEARLY_BUDGETS,
        costs.discount_rate_sensitivity: sql.COSTS_BY_RATE,
        costs.break_even_discount_rate: sql.BREAK_EVEN_RATES,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


def test_standard_scenario_matches_known_values(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path,
        "cost_scenarios",
        [make_scenario(1, discount_rate=None, failure_rate=None)],
    )
    result = costs.standard_cost_model(spark, data_dir).first()
    assert result.reject_ind_yr_val == pytest.approx(
        [47_250_000, 108_675_000, 108_675_000, 103_950_000, 103_950_000]
    )
    assert result.reject_pres_val == pytest.approx(443_369_876.14, abs=0.01)
    assert result.ini_rejuv_cost == pytest.approx(144_375_000, abs=0.01)
    assert result.rejuv_pres_val == pytest.approx(542_726_194.30, abs=0.01)
    assert result.total_sys_replace == 1_050_000_000
    assert result.total_rejuv_cost == pytest.approx(986_096_070.43, abs=0.01)


def test_invalid_scenarios_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_scenario(1),
        make_scenario(2, mean_length=math.nan),
        make_scenario(3, failure_rate=[0.1, None]),
        make_scenario(4, discount_rate=-1.0),
    ]
    results_df = costs.scenario_cost_model(
        spark,
        append_input_rows(tmp_path / "in", "cost_scenarios", rows),
        f"{tmp_path}/out",
    )
    assert collect_sorted_tuples(results_df, "scenario_id") == [(1,)]
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/unusable"), "scenario_id", "reason"
    ) == [
        (2, "mean_length is not a finite number"),
        (3, "failure_rate is not a list of finite numbers"),
        (4, "discount_rate is not above -1"),
    ]


def test_break_even_rate_for_single_future_cost(spark, tmp_path):
    no_upfront_cost = {"cost_ratio": 0.0, "accept_rate": 1.0, "replacement_rate": []}
    rows = [
        make_scenario(year, failure_rate=[0.0] * (year - 1) + [1.9], **no_upfront_cost)
        for year in (1, 2, 600)
    ]
    rates = collect_sorted_tuples(
        costs.break_even_discount_rate(
            spark, append_input_rows(tmp_path, "cost_scenarios", rows)
        )
    )
    assert rates == [
        (year, pytest.approx(1.9 ** (1 / year) - 1, abs=1e-12)) for year in (1, 2, 600)
    ]


def test_budget_sums_valid_scenarios_by_year(spark, tmp_path):
    base_fields = {
        "budget_id": 7,
        "pot_candidates": 10.0,
        "mean_length": 10.0,
        "replacement_cost": 10.0,
        "cost_ratio": 0.5,
    }
    rate_fields = {
        "reject_rate": 0.25,
        "accept_rate": 0.75,
        "replacement_rate": [1.0],
        "failure_rate": [0.5, 0.0],
    }
    rows = [
        make_scenario(n, **base_fields, **rate_fields, discount_rate=rate)
        for n, rate in enumerate([0.0, 1.0, -1.0])
    ]
    budget_df = costs.portfolio_yearly_budget(
        spark, append_input_rows(tmp_path, "cost_scenarios", rows)
    )
    assert collect_sorted_tuples(budget_df) == [
        (7, 0, 2, 750, 750),
        (7, 1, 2, 1250, 625 + 312.5),
        (7, 2, 2, 0, 0),
    ]

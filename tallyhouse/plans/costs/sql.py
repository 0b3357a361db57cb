"""Independent DuckDB SQL reference implementations of the cost jobs."""


def _valid_scenarios_sql(scenarios: str) -> str:
    return f"""(
    SELECT *, pot_candidates * mean_length * replacement_cost AS base,
        cost_ratio * base * accept_rate AS initial,
        [base * reject_rate * share FOR share IN replacement_rate] AS replacement,
        [base * accept_rate * share FOR share IN failure_rate] AS failure
    FROM {scenarios}
    WHERE replacement_rate IS NOT NULL AND failure_rate IS NOT NULL AND discount_rate > -1
        AND list_bool_and([coalesce(isfinite(x), false) FOR x IN replacement_rate || failure_rate || [
            cost_ratio, reject_rate, accept_rate, pot_candidates, mean_length, replacement_cost,
            discount_rate, outage, reliability
        ]])
)"""


def _present_value_sql(costs: str, rate: str) -> str:
    return f"coalesce(list_sum(list_transform({costs}, lambda cost, n: cost / pow(1 + {rate}, n))), 0)"


def _total_cost_sql(rate: str) -> str:
    return f"(outage + reliability + initial + {_present_value_sql('replacement', rate)} + {_present_value_sql('failure', rate)})"


def _cost_model_sql(scenarios: str) -> str:
    return f"""
SELECT scenario_id, replacement AS reject_ind_yr_val,
    {_present_value_sql("replacement", "discount_rate")} AS reject_pres_val,
    initial AS ini_rejuv_cost, failure AS rejuv_ind_yr_val,
    initial + {_present_value_sql("failure", "discount_rate")} AS rejuv_pres_val,
    base AS total_sys_replace, {_total_cost_sql("discount_rate")} AS total_rejuv_cost
FROM {_valid_scenarios_sql(scenarios)}"""


_VALID_SCENARIOS = _valid_scenarios_sql("cost_scenarios")

SCENARIO_COSTS = _cost_model_sql("cost_scenarios")

STANDARD_COSTS = _cost_model_sql("""(
    SELECT scenario_id, pot_candidates, mean_length, replacement_cost,
        0.25 AS cost_ratio, 0.45 AS reject_rate, 0.55 AS accept_rate, 0.02 AS discount_rate,
        0 AS outage, 0 AS reliability, [0.10, 0.23, 0.23, 0.22, 0.22]::DOUBLE[] AS replacement_rate,
        [percentage / 100 FOR percentage IN [
            0.05, 0.24, 0.53, 0.89, 1.32, 1.77, 2.26, 2.76, 3.25, 3.72,
            4.15, 4.54, 4.86, 5.11, 5.27, 5.36, 5.35, 5.27, 5.10, 4.86,
            4.57, 4.22, 3.85, 3.46, 3.06, 2.66, 2.28, 1.93, 1.61, 1.31
        ]] AS failure_rate
    FROM cost_scenarios
)""")

_COSTS = f"""(
    WITH usable AS {_VALID_SCENARIOS}
    SELECT *, cost / pow(1 + discount_rate, year_no) AS present_value
    FROM (
        SELECT *, 'initial' AS kind, 0 AS year_no, initial AS cost FROM usable
        UNION ALL
        SELECT *, 'replacement', generate_subscripts(replacement, 1)::INT, unnest(replacement) FROM usable
        UNION ALL
        SELECT *, 'failure', generate_subscripts(failure, 1)::INT, unnest(failure) FROM usable
    )
)"""

YEARLY_COSTS = f"SELECT scenario_id, kind, year_no, cost, present_value FROM {_COSTS}"

YEARLY_BUDGETS = f"""
SELECT budget_id, year_no, count(DISTINCT scenario_id) AS scenarios, sum(cost) AS cost,
    sum(present_value) AS present_value
FROM {_COSTS} GROUP BY ALL"""

COSTS_BY_RATE = f"""
SELECT scenario_id, rate_percent, {_total_cost_sql("rate_percent / 100")} AS total_rejuv_cost,
    {_total_cost_sql("rate_percent / 100")} / nullif(base, 0) AS share_of_replacement
FROM (SELECT *, unnest(range(11))::INT AS rate_percent FROM {_VALID_SCENARIOS})"""

BREAK_EVEN_RATES = f"""
WITH RECURSIVE usable AS {_VALID_SCENARIOS},
halving AS (
    SELECT *, 0.001::DOUBLE AS low, 0.999::DOUBLE AS width FROM usable
    WHERE list_min(replacement || failure) >= 0 AND {_total_cost_sql("0.001")} > base AND {_total_cost_sql("1")} < base
    UNION ALL
    SELECT * REPLACE (if({_total_cost_sql("low + width / 2")} > base, low + width / 2, low) AS low, width / 2 AS width)
    FROM halving WHERE width > 1e-15
)
SELECT scenario_id, max(low) AS break_even_rate
FROM usable LEFT JOIN halving USING (scenario_id) GROUP BY scenario_id"""

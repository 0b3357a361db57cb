"""Cost model comparing rejuvenation of a group of cable segments with immediate replacement.

Eligible segments are rejuvenated immediately and replaced as they fail over time. Rejected
segments are replaced over the next few years. Values are not rounded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, transform, when

from tallyhouse.functions.discounting import present_value
from tallyhouse.functions.numbers import all_finite, is_finite
from tallyhouse.session import resolve_output_dir, run_concurrently
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import COST_SCENARIOS
from tallyhouse.sources.stored import write_table

# Percentage of rejuvenated segments that fail in each of 30 years under the standard assumptions.
STANDARD_FAILURE_PERCENTAGES = [
    0.05,
    0.24,
    0.53,
    0.89,
    1.32,
    1.77,
    2.26,
    2.76,
    3.25,
    3.72,
    4.15,
    4.54,
    4.86,
    5.11,
    5.27,
    5.36,
    5.35,
    5.27,
    5.10,
    4.86,
    4.57,
    4.22,
    3.85,
    3.46,
    3.06,
    2.66,
    2.28,
    1.93,
    1.61,
    1.31,
]

# Standard values for every scenario input except size and unit cost.
STANDARD_ASSUMPTIONS = {
    "cost_ratio": 0.25,
    "reject_rate": 0.45,
    "accept_rate": 0.55,
    "discount_rate": 0.02,
    "outage": 0.0,
    "reliability": 0.0,
    "replacement_rate": [0.10, 0.23, 0.23, 0.22, 0.22],
    "failure_rate": [percentage / 100 for percentage in STANDARD_FAILURE_PERCENTAGES],
}


def invalid_reason() -> Column:
    """Return the validation error for a scenario's first invalid input, or null if the scenario is valid."""
    reasons = []
    for name, sql_type in COST_SCENARIOS.items():
        if sql_type == "double":
            reasons.append(when(~is_finite(name), f"{name} is not a finite number"))
        elif sql_type == "array<double>":
            reasons.append(
                when(~all_finite(name), f"{name} is not a list of finite numbers")
            )
    return coalesce(
        *reasons, when(col("discount_rate") <= -1, "discount_rate is not above -1")
    )


def with_cash_flows(scenarios: DataFrame) -> DataFrame:
    """Filter to valid scenarios and add their cash flow columns.

    ``base`` is the cost of replacing everything now. Rejuvenation costs ``initial`` in year 0, plus
    the yearly amounts in the ``replacement`` and ``failure`` arrays from year 1.
    """
    base_cost = col("pot_candidates") * col("mean_length") * col("replacement_cost")
    rejected_cost = base_cost * col("reject_rate")
    accepted_cost = base_cost * col("accept_rate")
    return scenarios.filter(invalid_reason().isNull()).withColumns(
        {
            "base": base_cost,
            "initial": col("cost_ratio") * base_cost * col("accept_rate"),
            "replacement": transform(
                "replacement_rate", lambda rate: rejected_cost * rate
            ),
            "failure": transform("failure_rate", lambda rate: accepted_cost * rate),
        }
    )


def lump_sum_costs() -> Column:
    return col("outage") + col("reliability")


def evaluate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Compute the model's seven outputs for each valid scenario."""
    outputs = with_cash_flows(scenarios).select(
        "scenario_id",
        col("replacement").alias("reject_ind_yr_val"),
        present_value("replacement", "discount_rate").alias("reject_pres_val"),
        col("initial").alias("ini_rejuv_cost"),
        col("failure").alias("rejuv_ind_yr_val"),
        (col("initial") + present_value("failure", "discount_rate")).alias(
            "rejuv_pres_val"
        ),
        col("base").alias("total_sys_replace"),
        lump_sum_costs().alias("lump_costs"),
    )
    total_cost = col("lump_costs") + col("rejuv_pres_val") + col("reject_pres_val")
    return outputs.withColumn("total_rejuv_cost", total_cost).drop("lump_costs")


def _evaluate_and_write(scenarios: DataFrame, output_dir: str) -> DataFrame:
    invalid_df = scenarios.withColumn("reason", invalid_reason()).filter(
        col("reason").isNotNull()
    )
    results, _ = run_concurrently(
        scenarios.sparkSession,
        lambda: write_table(evaluate_scenarios(scenarios), f"{output_dir}/results"),
        lambda: write_table(invalid_df, f"{output_dir}/unusable"),
    )
    return results


def scenario_cost_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each scenario using its own inputs.

    Writes the outputs to ``results``, and invalid scenarios with their reasons to ``unusable``.
    """
    return _evaluate_and_write(
        read_input(spark, data_dir, "cost_scenarios"),
        resolve_output_dir(spark, output_dir),
    )


def standard_cost_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each scenario using its own size and unit cost with the standard assumptions.

    Writes the same tables as `scenario_cost_model`.
    """
    overrides = {name: lit(value) for name, value in STANDARD_ASSUMPTIONS.items()}
    scenarios = read_input(spark, data_dir, "cost_scenarios").withColumns(overrides)
    return _evaluate_and_write(scenarios, resolve_output_dir(spark, output_dir))

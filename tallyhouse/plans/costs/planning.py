"""Yearly cost schedules and discount rate analysis for the cost model. Invalid scenarios are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    count,
    explode,
    expr,
    forall,
    inline,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.functions.discounting import (
    discounted_value,
    present_value,
    solve_discount_rate,
)
from tallyhouse.functions.numbers import add_present
from tallyhouse.plans.costs.model import lump_sum_costs, with_cash_flows
from tallyhouse.sources.inputs import read_input

# Search bounds for the break-even rate.
LOWEST_RATE, HIGHEST_RATE = 0.001, 1.0


def _read_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid scenarios and add a ``yearly`` array of total costs per year, starting at year 1."""
    cash_flows = with_cash_flows(read_input(spark, data_dir, "cost_scenarios"))
    return cash_flows.withColumn(
        "yearly", zip_with("replacement", "failure", add_present)
    )


def _upfront_cost() -> Column:
    return lump_sum_costs() + col("initial")


def _total_cost_at_rate(rate: Column) -> Column:
    return _upfront_cost() + present_value("yearly", rate)


def yearly_cost_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's initial, replacement and failure costs by year, undiscounted and at present value."""
    schedules = array(
        expr("struct('initial' AS kind, 0 AS first_year, array(initial) AS costs)"),
        expr("struct('replacement' AS kind, 1 AS first_year, replacement AS costs)"),
        expr("struct('failure' AS kind, 1 AS first_year, failure AS costs)"),
    )
    costs_by_kind = _read_cash_flows(spark, data_dir).select(
        "scenario_id", "discount_rate", inline(schedules)
    )
    year = col("first_year") + col("index")
    return costs_by_kind.select("*", posexplode("costs").alias("index", "cost")).select(
        "scenario_id",
        "kind",
        year.alias("year_no"),
        "cost",
        discounted_value("cost", "discount_rate", year).alias("present_value"),
    )


def portfolio_yearly_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate costs by budget and year, discounting each scenario at its own rate."""
    exploded_costs = posexplode(array_prepend("yearly", col("initial"))).alias(
        "year_no", "cost"
    )
    yearly_costs = _read_cash_flows(spark, data_dir).select(
        "budget_id", "discount_rate", exploded_costs
    )
    return yearly_costs.groupBy("budget_id", "year_no").agg(
        count("*").alias("scenarios"),
        F.sum("cost").alias("cost"),
        F.sum(discounted_value("cost", "discount_rate", "year_no")).alias(
            "present_value"
        ),
    )


def discount_rate_sensitivity(
    spark: SparkSession, data_dir: str, highest_percent: int = 10
) -> DataFrame:
    """Compute the rejuvenation cost at each whole-percent discount rate from 0 to ``highest_percent``.

    The cost is also reported as a fraction of the immediate replacement cost.
    """
    rate_percent = explode(sequence(lit(0), lit(highest_percent)))
    scenario_rates = _read_cash_flows(spark, data_dir).withColumn(
        "rate_percent", rate_percent
    )
    totals = scenario_rates.withColumn(
        "total_rejuv_cost", _total_cost_at_rate(col("rate_percent") / 100)
    )
    replacement_share = try_divide("total_rejuv_cost", "base").alias(
        "share_of_replacement"
    )
    return totals.select(
        "scenario_id", "rate_percent", "total_rejuv_cost", replacement_share
    )


def break_even_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the discount rate above which rejuvenation is cheaper than immediate replacement.

    The rate is null unless it lies between 0.1% and 100%. It is also null if any yearly cost is
    negative, because the solution may then not be unique.
    """
    base_cost = col("base")
    has_unique_rate = (
        forall(concat("replacement", "failure"), lambda cost: cost >= 0)
        & (_total_cost_at_rate(lit(LOWEST_RATE)) > base_cost)
        & (_total_cost_at_rate(lit(HIGHEST_RATE)) < base_cost)
    )
    rate = solve_discount_rate("yearly", base_cost - _upfront_cost(), LOWEST_RATE)
    return _read_cash_flows(spark, data_dir).select(
        "scenario_id", when(has_unique_rate, rate).alias("break_even_rate")
    )

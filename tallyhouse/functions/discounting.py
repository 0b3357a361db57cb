"""Discounted cash flow expressions. Arrays of annual cash flows start at year 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_repeat, lit, reverse, struct, when

from tallyhouse.functions.columns import ColumnOrName, to_column

_MAX_ITERATIONS = 64
_RATE_TOLERANCE = 1e-13


def discounted_value(
    amount: ColumnOrName, rate: ColumnOrName, year: ColumnOrName
) -> Column:
    """Discount ``amount`` from ``year`` back to year 0."""
    return to_column(amount) * F.pow(1 + to_column(rate), -to_column(year))


def present_value(cash_flows: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the present value of an array of annual cash flows, or 0 for an empty array."""
    growth = 1 + to_column(rate)
    return aggregate(
        reverse(cash_flows), lit(0.0), lambda acc, amount: (acc + amount) / growth
    )


def solve_discount_rate(
    cash_flows: ColumnOrName, target: ColumnOrName, min_rate: float
) -> Column:
    """Solve for the rate at which the present value of ``cash_flows`` equals ``target``.

    Cash flows must be non-negative and the solution must be above ``min_rate``. The log of the
    present value is convex and nearly linear in ``log(1 + rate)``, so Newton's method in log-log
    space converges from below in a few iterations without overshooting, for any horizon.
    """

    def discount_one_year(acc: Column, amount: Column, growth: Column) -> Column:
        total = acc["value"] + amount
        return struct(
            (total / growth).alias("value"),
            ((acc["slope"] + total) / growth).alias("slope"),
        )

    def newton_update(growth: Column, valuation: Column) -> Column:
        factor = F.pow(
            valuation["value"] / to_column(target),
            valuation["value"] / valuation["slope"],
        )
        return struct(
            (growth * factor).alias("growth"),
            (factor > 1 + _RATE_TOLERANCE).alias("moving"),
        )

    def iterate(state: Column, _: Column) -> Column:
        next_state = aggregate(
            reverse(cash_flows),
            struct(lit(0.0).alias("value"), lit(0.0).alias("slope")),
            lambda acc, amount: discount_one_year(acc, amount, state["growth"]),
            lambda valuation: newton_update(state["growth"], valuation),
        )
        return when(state["moving"], next_state).otherwise(state)

    initial_state = struct(lit(1 + min_rate).alias("growth"), lit(True).alias("moving"))
    return aggregate(
        array_repeat(lit(0), _MAX_ITERATIONS),
        initial_state,
        iterate,
        lambda state: state["growth"] - 1,
    )

"""Discounted costs of rejuvenating cable segments instead of replacing them."""

from tallyhouse.plans.costs.model import scenario_cost_model, standard_cost_model
from tallyhouse.plans.costs.planning import (
    break_even_discount_rate,
    discount_rate_sensitivity,
    portfolio_yearly_budget,
    yearly_cost_schedule,
)

__all__ = [
    "break_even_discount_rate",
    "discount_rate_sensitivity",
    "portfolio_yearly_budget",
    "scenario_cost_model",
    "standard_cost_model",
    "yearly_cost_schedule",
]

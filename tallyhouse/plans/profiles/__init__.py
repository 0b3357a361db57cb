"""Exploratory profiling of any CSV export: column summaries and correlations."""

from tallyhouse.plans.profiles.analysis import analyse_csv

__all__ = ["analyse_csv"]

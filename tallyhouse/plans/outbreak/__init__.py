"""Daily outbreak reports: rates, rankings, totals and vaccination coverage."""

from tallyhouse.plans.outbreak.coverage import (
    vaccination_coverage,
    vaccination_coverage_table,
    vaccination_coverage_view,
)
from tallyhouse.plans.outbreak.daily_run import outbreak_report_run
from tallyhouse.plans.outbreak.imports import (
    case_panel_upsert,
    continent_daily_totals_stream,
    panel_import_check,
    stored_coverage,
    vaccination_coverage_refresh,
)
from tallyhouse.plans.outbreak.reports import (
    case_fatality_rate,
    case_panel_extract,
    continent_peak_deaths,
    daily_global_totals,
    death_snapshot,
    global_totals,
    infection_rate,
    infection_snapshot,
    peak_infection_rate,
)

__all__ = [
    "case_fatality_rate",
    "case_panel_extract",
    "case_panel_upsert",
    "continent_daily_totals_stream",
    "continent_peak_deaths",
    "daily_global_totals",
    "death_snapshot",
    "global_totals",
    "infection_rate",
    "infection_snapshot",
    "outbreak_report_run",
    "panel_import_check",
    "peak_infection_rate",
    "stored_coverage",
    "vaccination_coverage",
    "vaccination_coverage_refresh",
    "vaccination_coverage_table",
    "vaccination_coverage_view",
]

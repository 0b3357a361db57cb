"""Run the full outbreak analysis as a single job."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.plans.outbreak import reports
from tallyhouse.plans.outbreak.coverage import read_panels, vaccination_coverage
from tallyhouse.session import resolve_output_dir, run_concurrently
from tallyhouse.sources.stored import write_table


def outbreak_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = reports.DEFAULT_RUN_DATE,
    location: str = reports.DEFAULT_LOCATION,
) -> DataFrame:
    """Write each of the nine outbreak reports to a directory named after it, and return the row counts.

    Both panels are validated before anything is written. Rerunning overwrites the reports.
    """
    read_panels(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    queries = {
        "case_panel_extract": reports.case_panel_extract,
        "case_fatality_rate": partial(reports.case_fatality_rate, location=location),
        "infection_rate": partial(reports.infection_rate, location=location),
        "infection_snapshot": partial(reports.infection_snapshot, run_date=run_date),
        "death_snapshot": partial(reports.death_snapshot, run_date=run_date),
        "peak_infection_rate": reports.peak_infection_rate,
        "continent_peak_deaths": reports.continent_peak_deaths,
        "global_totals": reports.global_totals,
        "vaccination_coverage": vaccination_coverage,
    }

    def write_report(name: str) -> DataFrame:
        report_df = write_table(queries[name](spark, data_dir), f"{output_dir}/{name}")
        return report_df.agg(lit(name).alias("report"), count("*").alias("row_count"))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(write_report, name) for name in queries)),
    )

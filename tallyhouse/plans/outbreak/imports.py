"""Data quality checks for imported panels and incremental updates of the stored tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    to_json,
    trunc,
    xxhash64,
)

from tallyhouse.functions.parsing import parse_count
from tallyhouse.functions.times import (
    MICROSECOND_FORMATS,
    to_timestamp_ntz,
    period_conditions,
)
from tallyhouse.operators.cleaning import nans_to_null
from tallyhouse.operators.relational import first_per_group
from tallyhouse.operators.skew import Sample, dimension_join, make_dimension_joiner
from tallyhouse.plans.outbreak.coverage import (
    PANEL_KEYS,
    join_cases_and_doses,
    read_panels,
    with_coverage_percentage,
    with_running_total,
)
from tallyhouse.plans.outbreak.reports import has_continent, with_numeric_counts
from tallyhouse.session import materialize, resolve_output_dir, run_concurrently
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.revised import RevisionedTable
from tallyhouse.sources.stored import VersionedTable, partition_by_month
from tallyhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    stream_input_table,
)
from tallyhouse.streaming.sinks import maintain_aggregate_table

DEFAULT_IMPORT_DATES = (date(2024, 6, 15),)

# Deduplication keeps the first row per key when sorted by these columns, descending with nulls last.
_PRECEDENCE_COLUMNS = [
    "loaded_at",
    "total_cases",
    "new_cases",
    "population",
    "total_deaths",
    "new_deaths",
    "continent",
]


def _unparseable_flag(col_name: str) -> Column:
    return (col(col_name).isNotNull() & parse_count(col_name).isNull()).cast("int")


def panel_import_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per location: duplicate dates, unmatched dates and unparseable counts."""
    cases, doses = read_panels(spark, data_dir)
    combined_df = cases.select(
        *PANEL_KEYS,
        lit(True).alias("is_case"),
        (_unparseable_flag("total_deaths") + _unparseable_flag("new_deaths")).alias(
            "bad"
        ),
    ).unionByName(
        doses.select(
            *PANEL_KEYS,
            lit(False).alias("is_case"),
            _unparseable_flag("new_vaccinations").alias("bad"),
        )
    )
    counts_by_date = combined_df.groupBy(*PANEL_KEYS).agg(
        count_if("is_case").alias("cases"),
        count_if(~col("is_case")).alias("doses"),
        F.sum("bad").alias("bad"),
    )
    return counts_by_date.groupBy("location").agg(
        F.sum("cases").alias("case_rows"),
        F.sum("doses").alias("vaccination_rows"),
        count_if(greatest("cases", "doses") > 1).alias("repeated_dates"),
        count_if(col("doses") == 0).alias("case_only_dates"),
        count_if(col("cases") == 0).alias("vaccination_only_dates"),
        F.sum("bad").alias("bad_counts"),
    )


def current_reports(cases: DataFrame) -> DataFrame:
    """Deduplicate by location and date, keeping the latest imported row and breaking ties by highest values."""
    return first_per_group(
        cases, PANEL_KEYS, [desc(name) for name in _PRECEDENCE_COLUMNS]
    )


def upsert_cases(cases: DataFrame, table_path: str) -> DataFrame:
    """Upsert one import into the stored panel, rewriting only the affected month partitions."""
    table = VersionedTable(cases.sparkSession, table_path, partition_by_month("date"))
    table.merge(nans_to_null(cases), current_reports)
    return table.read()


def case_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    import_dates: Sequence[date] = DEFAULT_IMPORT_DATES,
) -> DataFrame:
    """Upsert case imports into ``case_panel``, so that corrections replace earlier reports.

    The input is applied in batches, split by ``loaded_at`` at the ``import_dates``. The upsert is
    idempotent, and the result does not depend on the batch boundaries.
    """
    cases = read_input(spark, data_dir, "daily_cases")
    table_path = f"{resolve_output_dir(spark, output_dir)}/case_panel"
    for in_period in period_conditions("loaded_at", import_dates):
        panel = upsert_cases(cases.filter(in_period), table_path)
    return panel


def _compute_import_digests(panel_name: str, panel: DataFrame) -> DataFrame:
    """Return one digest per import of a panel, used to detect changes to the import's rows."""
    row_hash = xxhash64(to_json(struct(*panel.columns), MICROSECOND_FORMATS)).cast(
        "decimal(20,0)"
    )
    return panel.groupBy(lit(panel_name).alias("panel"), "loaded_at").agg(
        F.sum(row_hash).alias("digest")
    )


def _append_missing_rows(
    table: VersionedTable, delivered: DataFrame, is_recent: Column
) -> None:
    """Append the recent ``delivered`` rows that are missing from ``table``, preserving duplicates."""
    recent_df = delivered.filter(is_recent)
    table.append(
        recent_df.exceptAll(table.read().filter(is_recent))
        if table.exists()
        else recent_df
    )


class CoverageStore:
    """The coverage table in ``store_dir`` and the state needed to update it incrementally.

    The state consists of both panels, monthly dose totals per location, and a digest of every
    applied import. The digests are written last, so an interrupted import is reprocessed.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.panels = {
            name: VersionedTable(spark, f"{store_dir}/{name}")
            for name in ("cases", "doses")
        }
        self.applied = VersionedTable(spark, f"{store_dir}/imports")
        self.coverage = RevisionedTable(
            spark, f"{store_dir}/coverage_revisions", ["location", "month"]
        )
        self.monthly = RevisionedTable(
            spark, f"{store_dir}/monthly_revisions", ["location", "month"]
        )

    def read(self) -> DataFrame:
        return self.coverage.read().drop("month")

    def refresh(self, cases: DataFrame, doses: DataFrame) -> None:
        """Apply imports that are new or have gained rows. They may arrive in any order and in either panel.

        The panels may contain the full history or a subset of imports. Only locations in the
        changed imports are recomputed, each from its earliest affected month.
        """
        panels = {
            "cases": cases.select("loaded_at", *PANEL_KEYS, "continent", "population"),
            "doses": doses.select("loaded_at", *PANEL_KEYS, "new_vaccinations"),
        }
        digests = reduce(
            DataFrame.union,
            (_compute_import_digests(name, panel) for name, panel in panels.items()),
        )
        changed_imports = materialize(
            digests.subtract(self.applied.read()) if self.applied.exists() else digests
        )
        (min_loaded_at,) = changed_imports.agg(F.min("loaded_at")).first()
        if min_loaded_at is None and self.applied.exists():
            return
        # Literal bounds are pushed down to the scans, which can then skip older files.
        is_recent = col("loaded_at") >= to_timestamp_ntz(min_loaded_at or date.max)
        append_tasks = (
            partial(_append_missing_rows, self.panels[name], panel, is_recent)
            for name, panel in panels.items()
        )
        run_concurrently(self.spark, *append_tasks)
        if self.applied.exists():
            updates_df = cases.unionByName(doses, allowMissingColumns=True).filter(
                is_recent
            )
            updates_df = dimension_join(
                updates_df,
                changed_imports.select("loaded_at").distinct(),
                ["loaded_at"],
                "left_semi",
            )
            affected_locations = materialize(
                updates_df.groupBy("location").agg(
                    F.min(_month_start()).alias("first_month")
                )
            )
            self._revise(*self._pairs_of(affected_locations))
        else:
            self._revise(
                *join_cases_and_doses(*(table.read() for table in self.panels.values()))
            )
        self.applied.append(changed_imports)

    def _pairs_of(self, affected_locations: DataFrame) -> tuple[DataFrame, Sample]:
        """Join cases and doses for each ``location`` from its ``first_month`` onwards.

        An opening row per location carries the dose total of the earlier months.
        """
        join_affected = make_dimension_joiner(affected_locations, ["location"], "inner")
        min_month = to_timestamp_ntz(
            affected_locations.agg(F.min("first_month")).first()[0]
        )
        recent_panels = (
            table.read().filter(col("date") >= min_month)
            for table in self.panels.values()
        )
        joined_df, key_sample = join_cases_and_doses(
            *(
                join_affected(panel).filter("date >= first_month")
                for panel in recent_panels
            )
        )
        # The opening rows have a null date, so they sort first.
        opening_totals = _sum_doses_by(
            join_affected(self.monthly.read()).filter("month < first_month"), "location"
        )
        return (
            joined_df.unionByName(opening_totals, allowMissingColumns=True),
            key_sample,
        )

    def _revise(self, joined_df: DataFrame, key_sample: Sample) -> None:
        totals = with_coverage_percentage(
            with_running_total(joined_df, key_sample).filter(col("date").isNotNull())
        )
        revised_df = self.coverage.revise(totals.withColumn("month", _month_start()))
        self.monthly.revise(_sum_doses_by(revised_df, "location", "month"))


def _month_start() -> Column:
    return trunc(col("date").cast("date"), "month").cast("timestamp_ntz")


def _sum_doses_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("new_vaccinations").alias("new_vaccinations"))


def vaccination_coverage_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    import_dates: Sequence[date] = DEFAULT_IMPORT_DATES,
) -> DataFrame:
    """Incrementally update the stored coverage with all unprocessed rows, including late-arriving ones.

    Rows are applied in batches, split by ``loaded_at`` at the ``import_dates``. The result does not
    depend on the batch boundaries. An interrupted run leaves the table as of its last completed batch.
    """
    cases, doses = read_panels(spark, data_dir)
    store = CoverageStore(spark, resolve_output_dir(spark, output_dir))
    for in_period in period_conditions("loaded_at", import_dates):
        store.refresh(cases.filter(in_period), doses.filter(in_period))
    return store.read()


def stored_coverage(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the coverage table last committed to ``output_dir`` by `vaccination_coverage_refresh`."""
    return CoverageStore(spark, output_dir).read()


def _aggregate_daily_totals(reports: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("reports", "cases", "deaths")]
    return reports.groupBy("continent", "report_day").agg(*sums)


def continent_daily_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain daily new cases and deaths per continent from a stream, with no cutoff for late data."""
    output_dir = resolve_output_dir(spark, output_dir)
    reports = with_numeric_counts(
        stream_input_table(spark, data_dir, "daily_cases", pace).filter(has_continent())
    ).select(
        "continent",
        col("date").cast("date").alias("report_day"),
        lit(1).alias("reports"),
        col("new_cases").alias("cases"),
        col("new_deaths").alias("deaths"),
    )
    totals_table = VersionedTable(
        spark, f"{output_dir}/totals", partition_by_month("report_day")
    )
    return maintain_aggregate_table(
        reports, _aggregate_daily_totals, totals_table, f"{output_dir}/progress", pace
    )

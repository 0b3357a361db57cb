"""Running vaccination totals per location, available as a report, a typed table and a view.

Case rows with a non-null continent are joined to dose rows on location and date. Duplicate join
keys fan out, and all joined rows for a location and date share the same running total.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import nan_to_null, percent_of
from tallyhouse.functions.parsing import parse_count_sql, parse_count
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.skew import MAX_PIECES, Sample, join_on_keys, piece_rows
from tallyhouse.plans.outbreak.reports import has_continent
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.catalog import (
    create_typed_table,
    create_view,
    insert_by_position,
    parquet_relation,
)
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.sources.stored import write_table

PANEL_KEYS = ["location", "date"]

COVERAGE_TABLE_COLUMNS = {
    "continent": "varchar(255)",
    "location": "varchar(255)",
    "date": "timestamp_ntz",
    "population": "decimal(18,0)",
    "new_vaccinations": "decimal(18,0)",
    "running_vaccinations": "decimal(18,0)",
}

# A view cannot sample its input to detect skew, so it counts the rows per location on every read.
# Non-skewed locations use one window over their rows from both panels. Skewed (heavy) locations are
# pre-aggregated by date and bucketed by calendar day, with running totals computed within each day
# and then across days. Both paths give the same totals, so the LIMIT only bounds the broadcast size.
# Adaptive query execution (AQE) splits a skewed key only in a join that has its own shuffles, which
# the MERGE hint and the null-safe comparison force for the last two joins.
_COVERAGE_VIEW_SQL = """
WITH cases AS (SELECT * FROM {cases} WHERE continent IS NOT NULL),
panel_rows AS (
    SELECT * FROM (
        SELECT location, date, true AS is_report, NULL AS new_vaccinations FROM cases
        UNION ALL
        SELECT location, date, false, new_vaccinations FROM {doses}
    )
    WHERE location IS NOT NULL
),
heavy AS (
    SELECT location, count(*) AS n_rows FROM panel_rows GROUP BY location HAVING n_rows > {piece_rows}
    ORDER BY n_rows DESC, location LIMIT {max_heavy}
),
ordinary_rows AS (
    SELECT /*+ BROADCAST(heavy) */ *, count_if(is_report) OVER (
        PARTITION BY location ORDER BY date RANGE BETWEEN CURRENT ROW AND CURRENT ROW
    ) AS reports
    FROM panel_rows ANTI JOIN heavy USING (location) WHERE date IS NOT NULL
),
heavy_rows AS (
    SELECT /*+ BROADCAST(heavy) */ * FROM panel_rows SEMI JOIN heavy USING (location) WHERE date IS NOT NULL
),
dates AS (
    SELECT location, date, CAST(date AS date) AS day, count_if(is_report) * sum({count}) AS doses
    FROM heavy_rows GROUP BY location, date HAVING count_if(is_report) > 0 AND bool_or(NOT is_report)
),
days AS (
    SELECT location, day, sum(sum(doses)) OVER (
        PARTITION BY location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_days
    FROM dates GROUP BY location, day
),
totals AS (
    SELECT location, date, earlier_days,
        sum(doses) OVER (PARTITION BY location, day ORDER BY date) AS same_day
    FROM dates LEFT JOIN days USING (location, day)
),
running AS (
    SELECT location, date, new_vaccinations,
        sum(reports * {count}) OVER (PARTITION BY location ORDER BY date) AS running_vaccinations
    FROM ordinary_rows WHERE NOT is_report AND reports > 0
    UNION ALL
    SELECT /*+ MERGE(totals) */ location, date, new_vaccinations,
        coalesce(earlier_days + same_day, earlier_days, same_day) AS running_vaccinations
    FROM heavy_rows JOIN totals USING (location, date) WHERE NOT is_report
)
SELECT c.continent, c.location, c.date, c.population, r.new_vaccinations, r.running_vaccinations
FROM cases c JOIN running r ON c.location <=> r.location AND c.date = r.date
"""


def join_cases_and_doses(
    cases: DataFrame, doses: DataFrame
) -> tuple[DataFrame, Sample]:
    """Join cases to doses on location and date, and return the result with a sample of the join keys.

    Each panel is sampled once, and the samples are used for both the join and the running totals.
    """
    cases = cases.filter(has_continent()).select(
        *PANEL_KEYS, "continent", nan_to_null("population").alias("population")
    )
    doses = doses.select(
        *PANEL_KEYS, parse_count("new_vaccinations").alias("new_vaccinations")
    )
    samples = [Sample.take(panel, PANEL_KEYS) for panel in (cases, doses)]
    joined_df = join_on_keys(cases, doses, PANEL_KEYS, samples=samples)
    return joined_df.select(
        "continent", *PANEL_KEYS, "population", "new_vaccinations"
    ), Sample.union(*samples)


def with_running_total(joined_df: DataFrame, key_sample: Sample) -> DataFrame:
    location_groups = OrderedGroups.of(joined_df, ["location"], ["date"], key_sample)
    return location_groups.fold(
        running_vaccinations=running_sum("new_vaccinations")
    ).rows()


def with_coverage_percentage(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "percentage", percent_of("running_vaccinations", "population")
    )


def read_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "daily_cases"), read_input(
        spark, data_dir, "daily_vaccinations"
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative doses per location and date, with a percentage of population that can exceed 100."""
    cases, doses = read_panels(spark, data_dir)
    return with_coverage_percentage(
        with_running_total(*join_cases_and_doses(cases, doses))
    )


def vaccination_coverage_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load the running totals into a new catalog table with an explicit schema, and read it back.

    Fails if the table already exists. Rows that do not fit the schema are written to ``unfit_rows``.
    """
    cases, doses = read_panels(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    table = table or f"vaccination_coverage_{uuid.uuid4().hex}"
    create_typed_table(spark, table, COVERAGE_TABLE_COLUMNS, f"{output_dir}/coverage")
    joined_df, key_sample = join_cases_and_doses(cases, doses)
    # Sum as decimals so that a total too large for the table is rejected instead of overflowing.
    joined_df = joined_df.withColumn(
        "new_vaccinations", col("new_vaccinations").cast("decimal(18,0)")
    )
    rejected_df = insert_by_position(with_running_total(joined_df, key_sample), table)
    write_table(rejected_df, f"{output_dir}/unfit_rows")
    return spark.table(table)


def vaccination_coverage_view(
    spark: SparkSession,
    data_dir: str,
    view: str = "running_vaccinations",
    temporary: bool = True,
) -> DataFrame:
    """Create and return a view of the running totals that always reflects both panels' current data."""
    read_panels(spark, data_dir)
    query = _COVERAGE_VIEW_SQL.format(
        cases=parquet_relation(spark, input_path(data_dir, "daily_cases")),
        doses=parquet_relation(spark, input_path(data_dir, "daily_vaccinations")),
        count=parse_count_sql("new_vaccinations"),
        piece_rows=piece_rows(spark),
        max_heavy=MAX_PIECES,
    )
    create_view(spark, view, query, temporary)
    return spark.table(view)

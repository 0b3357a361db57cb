"""Order routing and report delivery. An order is keyed by its exact project and overall task."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import empty_to_null, equals_normalized
from tallyhouse.operators.skew import dimension_join
from tallyhouse.plans.inspections.limits import passes_thickness, with_spec_limits
from tallyhouse.plans.inspections.staging import append_sheets, read_sheets_and_records
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.reports import export_reports, report_name
from tallyhouse.sources.schemas import INSPECTIONS

ORDER_KEYS = ["project", "overall_task"]
DEFAULT_PROJECT = "Q41-100"
DEFAULT_FIRST_EXPORT = date(2023, 7, 1)

# Internal lab fields excluded from customer reports, as inclusive ranges of 1-based positions.
HIDDEN_FIELD_RANGES = [
    (1, 1),
    (3, 3),
    (48, 52),
    (57, 59),
    (63, 71),
    (74, 76),
    (79, 87),
    (90, 92),
]
REPORT_COLUMNS = {
    name: sql_type
    for position, (name, sql_type) in enumerate(INSPECTIONS.items(), 1)
    if not any(first <= position <= last for first, last in HIDDEN_FIELD_RANGES)
}


def order_key() -> Column:
    """Return the order's display key, ``project-task``. It is not guaranteed to be unique."""
    return array_join(array(*ORDER_KEYS), "-", null_replacement="")


def with_route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the order's routing ``status`` and, when it is ``ok``, the report ``destination``."""
    is_task_missing = empty_to_null("overall_task").isNull()
    status = when(is_task_missing, "missing_task").when(
        col("destination").isNull(), "unknown_project"
    )
    return dimension_join(df, routes, ["project"]).withColumns(
        {
            "status": status.otherwise("ok"),
            "destination": when(~is_task_missing, col("destination")),
        }
    )


def summarize_routed_orders(
    records: DataFrame, routes: DataFrame, /, **aggregates: Column
) -> DataFrame:
    """Return one row per order with its route, its ``records`` count and any additional aggregates."""
    aggregates = {"records": count("*"), **aggregates}
    orders = records.groupBy(*ORDER_KEYS).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    routed_orders = with_route(orders, routes)
    return routed_orders.select(
        *ORDER_KEYS,
        order_key().alias("order_key"),
        "status",
        "destination",
        *aggregates,
    )


def report_rows(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the ``destination`` and customer-facing columns of the records in routable orders."""
    return (
        with_route(records, routes)
        .filter("status = 'ok'")
        .selectExpr("destination", *REPORT_COLUMNS)
    )


def deliver_reports(
    records: DataFrame, routes: DataFrame, report_dir: str
) -> DataFrame:
    """Write a report for each routable order that has none yet, and return all delivered reports."""
    return export_reports(
        report_rows(records, routes).withColumn("report", report_name(*ORDER_KEYS)),
        report_dir,
    )


def _with_delivered_row_counts(
    orders: DataFrame, delivered_reports: DataFrame
) -> DataFrame:
    joined_df = orders.withColumn("report", report_name(*ORDER_KEYS)).join(
        delivered_reports, "report", "left"
    )
    return joined_df.select(
        *orders.columns, zeroifnull("report_rows").alias("report_rows")
    )


def deliver_selected_orders(
    records: DataFrame, selected_orders: DataFrame, routes: DataFrame, report_dir: str
) -> DataFrame:
    """Deliver reports for ``selected_orders`` and return a ``status`` per order that is selected or has records.

    Statuses, in order of precedence, are ``not_chosen``, ``missing_task``, ``unknown_project``,
    ``no_records`` and ``filed``. Matching on project and task is null-safe.
    """
    selected_orders = materialize(selected_orders.select(*ORDER_KEYS).distinct())
    delivered_reports = deliver_reports(
        dimension_join(records, selected_orders, ORDER_KEYS, "left_semi"),
        routes,
        report_dir,
    )
    tagged_keys = selected_orders.withColumn("is_choice", lit(True)).union(
        records.select(*ORDER_KEYS, lit(False))
    )
    orders = summarize_routed_orders(
        tagged_keys,
        routes,
        records=count_if(~col("is_choice")),
        is_chosen=bool_or("is_choice"),
    )
    status = (
        when(~col("is_chosen"), "not_chosen")
        .when(col("status") != "ok", col("status"))
        .when(col("records") == 0, "no_records")
        .otherwise("filed")
    )
    destination = when(status == "filed", col("destination")).alias("destination")
    return _with_delivered_row_counts(
        orders.select(*ORDER_KEYS, status.alias("status"), destination, "records"),
        delivered_reports,
    )


def project_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct projects in the inspection records, without normalizing their names."""
    return read_input(spark, data_dir, "inspections").select("project").distinct()


def task_pick_list(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Return the distinct overall tasks of ``project``, which is matched ignoring case and trailing spaces."""
    records = read_input(spark, data_dir, "inspections").filter(
        equals_normalized("project", project)
    )
    return records.select("overall_task").distinct()


def order_report_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing status and report destination of every order."""
    return summarize_routed_orders(
        read_input(spark, data_dir, "inspections"),
        read_input(spark, data_dir, "report_routes"),
    )


def order_report_rows(
    spark: SparkSession, data_dir: str, orders: DataFrame | None = None
) -> DataFrame:
    """Preview the reports: return the 71 customer-facing fields of every record that would be delivered.

    Pass ``orders``, a DataFrame of ``project`` and ``overall_task``, to preview only those orders.
    """
    records = read_input(spark, data_dir, "inspections")
    if orders is not None:
        records = dimension_join(
            records, orders.select(*ORDER_KEYS).distinct(), ORDER_KEYS, "left_semi"
        )
    return report_rows(records, read_input(spark, data_dir, "report_routes"))


def order_report_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_export: date = DEFAULT_FIRST_EXPORT,
) -> DataFrame:
    """Deliver reports for records tested before ``first_export``, then backfill the remaining orders.

    Reports from the first export are not overwritten. If ``report_rows`` is less than ``records``,
    the order has gained records since its report was delivered.
    """
    records = read_input(spark, data_dir, "inspections")
    routes = read_input(spark, data_dir, "report_routes")
    report_dir = f"{resolve_output_dir(spark, output_dir)}/reports"
    initial_records = records.filter(
        col("testing_completed") < lit(first_export.isoformat())
    )
    initial_reports = deliver_reports(initial_records, routes, report_dir)
    delivered_reports = deliver_reports(records, routes, report_dir)
    orders = summarize_routed_orders(records, routes).filter("status = 'ok'")
    run_number = when(col("report").isNotNull(), 1).otherwise(2).alias("written_in_run")
    orders = orders.join(
        initial_reports, report_name(*ORDER_KEYS) == col("report"), "left"
    )
    return _with_delivered_row_counts(
        orders.select(*ORDER_KEYS, "destination", run_number, "records"),
        delivered_reports,
    )


def inspection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_path: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline: append staged sheets, apply limits, check thickness and deliver reports.

    Tables are written to ``output_dir``. Sheets are read from ``data_dir`` unless ``staging_path`` is
    given, and ``report_dir`` defaults to ``reports`` under the output directory. Every step is
    idempotent and skips work done by earlier runs. Returns one row per order.
    """
    specs = read_input(spark, data_dir, "spec_limits")
    routes = read_input(spark, data_dir, "report_routes")
    output_dir = resolve_output_dir(spark, output_dir)
    all_records = append_sheets(
        *read_sheets_and_records(spark, data_dir, staging_path), output_dir
    )
    records = with_spec_limits(all_records, specs)
    delivered_reports = deliver_reports(
        records, routes, report_dir or f"{output_dir}/reports"
    )
    return _with_delivered_row_counts(
        summarize_routed_orders(records, routes, passed=count_if(passes_thickness())),
        delivered_reports,
    )


def file_orders(
    spark: SparkSession,
    data_dir: str,
    orders: DataFrame,
    output_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Append staged sheets, deliver reports for ``orders`` only, and return each order's delivery status.

    ``orders`` is a DataFrame of ``project`` and ``overall_task``. Directories are as in `inspection_report`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    routes = read_input(spark, data_dir, "report_routes")
    records = append_sheets(*read_sheets_and_records(spark, data_dir), output_dir)
    return deliver_selected_orders(
        records, orders, routes, report_dir or f"{output_dir}/reports"
    )

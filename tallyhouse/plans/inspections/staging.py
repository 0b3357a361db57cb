"""Validate staged data-entry sheets and append their rows to the inspection records.

Cells map to record fields by position. Row 1 of each sheet is the header, blank rows are skipped,
and rows delivered more than once are deduplicated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.parsing import parse_cell_sql, try_parse_cell_sql
from tallyhouse.operators.ordered import OrderedGroups, running_count
from tallyhouse.operators.skew import dimension_join, find_skewed_groups, lookup_join
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.inputs import input_path, read_input, read_parquet
from tallyhouse.sources.schemas import INSPECTION_STAGING, INSPECTIONS
from tallyhouse.sources.stored import VersionedTable, read_table

ROW_KEYS = ["sheet_id", "row_no"]


def _first_invalid_cell_position() -> Column:
    """Return the 1-based position of the first non-blank cell that cannot be parsed as its field's type."""
    types_sql = ", ".join(f"'{sql_type}'" for sql_type in INSPECTIONS.values())
    checks_sql = " ".join(
        f"WHEN '{sql_type}' THEN {try_parse_cell_sql('cell', sql_type)} IS NULL"
        for sql_type in ("double", "bigint", "date")
    )
    invalid_flags_sql = f"transform(cells, (cell, n) -> trim(cell) != '' AND CASE array({types_sql})[n] {checks_sql} END)"
    return expr(f"int(nullif(array_position({invalid_flags_sql}, true), 0))")


def extract_data_rows(staging: DataFrame) -> DataFrame:
    """Drop header and blank rows, and parse ``entry`` where it is an integer. Does not deduplicate."""
    rows = staging.filter(col("row_no") > 1).select(
        *ROW_KEYS, F.slice("cells", 1, len(INSPECTIONS)).alias("cells")
    )
    non_blank_rows = rows.filter("exists(cells, cell -> trim(cell) != '')")
    return non_blank_rows.withColumn(
        "entry", expr(try_parse_cell_sql("get(cells, 0)", "bigint"))
    )


def validate_rows(staging: DataFrame, records: DataFrame) -> DataFrame:
    """Return each data row with its rejection ``reason`` (null if valid) and first invalid ``field_no``.

    If several otherwise valid rows share a new entry number, only the first in sheet order is accepted.
    """
    data_rows = extract_data_rows(staging)
    deduplicated_rows = data_rows.withColumn(
        "field_no", _first_invalid_cell_position()
    ).dropDuplicates(ROW_KEYS)
    row_key = struct(*ROW_KEYS)
    entry_lookup = (
        deduplicated_rows.filter(col("field_no").isNull() & col("entry").isNotNull())
        .groupBy("entry")
        .agg(F.min(row_key).alias("first_claim"))
        .join(records.select("entry", lit(True).alias("is_stored")), "entry", "left")
    )
    reason = (
        when(col("field_no").isNotNull(), "bad_cell")
        .when(col("entry").isNull(), "missing_entry")
        .when(col("is_stored"), "entry_exists")
        .when(row_key != col("first_claim"), "entry_repeated")
    )
    joined_df = lookup_join(
        deduplicated_rows,
        entry_lookup,
        ["entry"],
        spread_by=ROW_KEYS,
        heavy=find_skewed_groups(data_rows, ["entry"]),
    )
    return joined_df.select(*ROW_KEYS, reason.alias("reason"), "field_no", "cells")


def assign_entry_numbers(staging: DataFrame, used_entries: DataFrame) -> DataFrame:
    """Number staged rows with a blank ``entry`` in sheet order, starting after the highest staged or used entry."""
    is_blank_sql = f"{parse_cell_sql('get(cells, 0)', 'string')} IS NULL AS is_blank"
    rows = materialize(
        extract_data_rows(staging).selectExpr(*ROW_KEYS, "entry", is_blank_sql)
    )
    max_entry = (
        rows.select("entry")
        .unionByName(used_entries.select("entry"))
        .agg(F.max("entry"))
        .scalar()
    )
    unnumbered_rows = rows.filter("is_blank").select(*ROW_KEYS)
    numbered_rows = (
        OrderedGroups.of(unnumbered_rows, [], ROW_KEYS, drop_copies=True)
        .fold(entry=running_count())
        .rows()
    )
    return numbered_rows.withColumn("entry", coalesce(max_entry, lit(0)) + col("entry"))


def _exclude_processed_rows(staging: DataFrame, *processed_dfs: DataFrame) -> DataFrame:
    processed_keys = reduce(
        DataFrame.union, (df.select(*ROW_KEYS).dropna() for df in processed_dfs)
    )
    return lookup_join(staging, processed_keys, ROW_KEYS, "left_anti")


def _copy_new_inspections(
    inspections: DataFrame, records_table: VersionedTable, rejects_table: VersionedTable
) -> None:
    """Insert new source inspections, moving any previously appended staged row with the same entry to the rejects."""
    new_records = inspections.withColumns(
        dict.fromkeys(ROW_KEYS, lit(None).cast("bigint"))
    )
    if not records_table.exists():
        records_table.append(new_records)
        return
    existing_records = records_table.read()
    new_records = materialize(
        new_records.join(
            existing_records.filter("sheet_id IS NULL"), "entry", "left_anti"
        )
    )
    if new_records.isEmpty():
        return
    conflicting_records = existing_records.filter("sheet_id IS NOT NULL").join(
        new_records, "entry", "left_semi"
    )
    if conflicting_records.isEmpty():
        records_table.append(new_records)
        return
    cells_sql = (
        f"array({', '.join(f'string({name})' for name in INSPECTIONS)}) AS cells"
    )
    rejected_rows = conflicting_records.selectExpr(
        *ROW_KEYS, "'entry_exists' AS reason", "int(NULL) AS field_no", cells_sql
    )
    rejects_table.append(_exclude_processed_rows(rejected_rows, rejects_table.read()))
    records_table.replace(
        dimension_join(
            existing_records,
            conflicting_records.select("entry"),
            ["entry"],
            "left_anti",
        ).unionByName(new_records)
    )


def _fill_blank_entries(
    staging: DataFrame, records: DataFrame, assignments_table: VersionedTable
) -> DataFrame:
    """Fill blank entries with generated numbers, which are persisted before use and never reassigned."""
    if assignments_table.exists():
        used_entries = records.select("entry").union(
            assignments_table.read().select("entry")
        )
        assignments_table.append(
            assign_entry_numbers(
                _exclude_processed_rows(staging, assignments_table.read()), used_entries
            )
        )
    else:
        assignments_table.append(assign_entry_numbers(staging, records))
    filled_cells = array_prepend(
        F.slice("cells", 2, len(INSPECTIONS)), col("entry").cast("string")
    )
    joined_df = dimension_join(staging, assignments_table.read(), ROW_KEYS)
    return joined_df.withColumn(
        "cells", when(isnull("entry"), col("cells")).otherwise(filled_cells)
    ).drop("entry")


def append_sheets(
    staging: DataFrame,
    inspections: DataFrame,
    table_dir: str,
    number_blanks: bool = False,
) -> DataFrame:
    """Append valid staged rows to the ``records`` table in ``table_dir``, and return the full table.

    Each run first copies new records from ``inspections``. Invalid rows go to ``rejected_rows`` with
    a reason. Both tables track the source sheet and row number, so each row is validated only once.
    With ``number_blanks``, rows without an entry are assigned one, which is persisted in
    ``given_numbers``; this includes rows that earlier runs rejected for a missing entry.
    """
    records_table, rejects_table, assignments_table = (
        VersionedTable(staging.sparkSession, f"{table_dir}/{name}")
        for name in ("records", "rejected_rows", "given_numbers")
    )
    _copy_new_inspections(inspections, records_table, rejects_table)
    if number_blanks:
        staging = _fill_blank_entries(staging, records_table.read(), assignments_table)
        if (
            rejects_table.exists()
            and not rejects_table.read().filter("reason = 'missing_entry'").isEmpty()
        ):
            rejects_table.replace(
                rejects_table.read().filter("reason != 'missing_entry'")
            )
    if rejects_table.exists():
        staging = _exclude_processed_rows(
            staging, records_table.read(), rejects_table.read()
        )
    validated_rows = materialize(validate_rows(staging, records_table.read()))
    # Write rejects first: if the job fails between the two writes, the valid rows still pass validation on retry.
    rejects_table.append(validated_rows.filter(col("reason").isNotNull()))
    field_exprs = [
        f"{parse_cell_sql(f'get(cells, {index})', sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(INSPECTIONS.items())
    ]
    records_table.append(
        validated_rows.filter(col("reason").isNull()).selectExpr(
            *field_exprs, *ROW_KEYS
        )
    )
    return records_table.read()


def read_sheets_and_records(
    spark: SparkSession, data_dir: str, staging_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the staged sheets (from ``staging_path`` if given) and the inspection records."""
    staging = read_parquet(
        spark,
        staging_path or input_path(data_dir, "inspection_staging"),
        INSPECTION_STAGING,
    )
    return staging, read_input(spark, data_dir, "inspections")


def inspection_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid staged rows to a persisted copy of the inspection records, and return all records."""
    return append_sheets(
        *read_sheets_and_records(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).drop(*ROW_KEYS)


def inspection_number_and_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_path: str | None = None,
) -> DataFrame:
    """Assign missing entry numbers, append all valid staged rows, and return all records.

    A record's ``origin`` is ``stored``, ``staged`` or ``numbered``. Reruns with the same
    ``output_dir`` are idempotent: assigned numbers are preserved and no row is appended twice.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    records = append_sheets(
        *read_sheets_and_records(spark, data_dir, staging_path),
        output_dir,
        number_blanks=True,
    )
    output_columns = [
        *ROW_KEYS,
        "project",
        "overall_task",
        "testing_completed",
        "xlpe_tracking_min",
    ]
    non_null_count_sql = f"size(array_remove(array({', '.join(f'isnull({name})' for name in INSPECTIONS)}), true)) AS filled_fields"
    summary_df = records.selectExpr("entry", *output_columns, non_null_count_sql)
    numbered_keys = read_table(spark, f"{output_dir}/given_numbers").select(
        *ROW_KEYS, lit("numbered").alias("origin")
    )
    staged_records = (
        summary_df.filter("sheet_id IS NOT NULL")
        .join(numbered_keys, ROW_KEYS, "left")
        .fillna({"origin": "staged"})
    )
    stored_records = summary_df.filter("sheet_id IS NULL").withColumn(
        "origin", lit("stored")
    )
    return stored_records.unionByName(staged_records).select(
        "entry", "origin", *output_columns, "filled_fields"
    )


def inspection_staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail validation, with the rejection reason, so they can be corrected."""
    return (
        validate_rows(*read_sheets_and_records(spark, data_dir))
        .filter(col("reason").isNotNull())
        .drop("cells")
    )


def next_entry_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored entry number plus one, or an empty DataFrame if there are no records."""
    return (
        read_input(spark, data_dir, "inspections")
        .agg((F.max("entry") + 1).alias("next_entry"))
        .dropna()
    )


def assign_entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive entry numbers, in sheet order and above all in use, to staged rows without one."""
    return assign_entry_numbers(*read_sheets_and_records(spark, data_dir))

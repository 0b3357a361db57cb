"""Test helpers for writing small input tables and comparing results with DuckDB or with each other."""

import math
import os
import time
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.sources import schemas
from tallyhouse.sources.files import Folder

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def append_input_rows(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> str:
    """Append ``rows`` to an input table as one Parquet file and return the data directory. Missing fields are null."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: ARROW_TYPES[sql_type]
            for name, sql_type in schemas.SCHEMAS_BY_TABLE[table].items()
        }
    )
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    # The streaming file source reads whole files in modification time order, so each file needs a distinct mtime.
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(table_dir / f"{file_index:04}.parquet")
    return str(data_dir)


def read_input_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.SCHEMAS_BY_TABLE:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=lambda row: _order(list(row)),
    )


def _order(value: object) -> tuple:
    if isinstance(value, list):
        return (1, [_order(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0, 0) if value is None else (1, value)


def _same(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        sorted(
            map(list, zip(*(table[name].to_pylist() for name in sort_columns))),
            key=_order,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _same(
            actual_row, expected_row
        ), f"{dict(zip(sort_columns, actual_row))} is not {dict(zip(sort_columns, expected_row))}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def parametrize_jobs(sql_by_job: Mapping[Callable, str]):
    """Parametrize a test over each ``job`` and the reference ``query`` that defines its expected result."""
    return pytest.mark.parametrize(
        ("job", "query"),
        [
            pytest.param(job, query, id=job.__name__)
            for job, query in sql_by_job.items()
        ],
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def run_with_crashes(run_job: Callable[[], DataFrame]) -> DataFrame:
    """Retry ``run_job`` until it succeeds, injecting one crash per table between the write and the commit."""
    crashed_paths = set()
    original_create_text = Folder.create_text

    def crash_or_commit(directory: Folder, name: str, text: str) -> None:
        if directory.path not in crashed_paths:
            crashed_paths.add(directory.path)
            raise Stopped(directory.path)
        original_create_text(directory, name, text)

    with patch.object(Folder, "create_text", crash_or_commit):
        while True:
            previous_crash_count = len(crashed_paths)
            try:
                result = run_job()
            except (Stopped, StreamingQueryException):
                if len(crashed_paths) == previous_crash_count:
                    raise
            else:
                assert crashed_paths
                return result


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

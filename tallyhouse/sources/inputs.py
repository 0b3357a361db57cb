"""Input tables, each stored in the data directory as a file or directory named ``NAME.parquet``."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import to_ddl_schema, quoted
from tallyhouse.sources import schemas


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def validate_schema(
    df: DataFrame, expected_schema: Mapping[str, str], table: str
) -> DataFrame:
    """Validate ``df`` and select the expected columns in order, ignoring whitespace around its column names."""
    actual_columns = {name.strip(): (name, sql_type) for name, sql_type in df.dtypes}
    errors = [
        (
            f"{name} is {actual_columns[name][1]}, not {sql_type}"
            if name in actual_columns
            else f"{name} is missing"
        )
        for name, sql_type in expected_schema.items()
        if name not in actual_columns or actual_columns[name][1] != sql_type
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    if df.columns == list(expected_schema):
        return df
    return df.selectExpr(
        *(
            f"{quoted(actual_columns[name][0])} AS {quoted(name)}"
            for name in expected_schema
        )
    )


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(
    spark: SparkSession, path: str, expected_schema: Mapping[str, str]
) -> DataFrame:
    return validate_schema(spark.read.parquet(path), expected_schema, path)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the data directory and validate its schema."""
    return read_parquet(
        spark, input_path(data_dir, table), schemas.SCHEMAS_BY_TABLE[table]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    values_by_column = {
        name: [row[position] for row in rows] for position, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(values_by_column), to_ddl_schema(schema))

"""Typed tables and views in the session catalog."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from tallyhouse.functions.columns import to_ddl_schema, quoted
from tallyhouse.session import materialize
from tallyhouse.sources.files import Folder


def create_typed_table(
    spark: SparkSession, name: str, schema: Mapping[str, str], path: str
) -> None:
    """Create an empty Parquet table. Fail if the table exists or its directory is not empty."""
    directory = Folder(spark, path)
    if spark.catalog.tableExists(name) or directory.names():
        raise FileExistsError(f"table {name} or its folder {path} exists already")
    directory.create()
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({to_ddl_schema(schema)}) USING parquet LOCATION :path",
        args={"name": name, "path": directory.path},
    )


def _cast_or_null(value: Column, sql_type: str) -> Column:
    """Cast ``value`` to ``sql_type``, returning null if the cast fails or exceeds the declared length."""
    base_type, _, type_args = sql_type.partition("(")
    if base_type in ("char", "varchar"):
        text = value.cast("string")
        return when(length(text) <= int(type_args.rstrip(")")), text)
    return value.try_cast(sql_type)


def insert_by_position(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to a catalog table, matching columns by position and casting to the table's types.

    Rows with a value that cannot be cast are rejected. They are returned with their original values
    and the name of the first failing column in ``unfit_column``.
    """
    target_schema = df.sparkSession.table(name).schema
    if len(target_schema) != len(df.columns):
        raise ValueError(
            f"table {name} has {len(target_schema)} columns, not {len(df.columns)}"
        )
    cast_columns, cast_failures = [], []
    for source_col, target_field in zip(df.columns, target_schema):
        value = col(quoted(source_col))
        # DataFrames expose CHAR/VARCHAR columns as strings and keep the declared type in metadata.
        sql_type = target_field.metadata.get(
            "__CHAR_VARCHAR_TYPE_STRING", target_field.dataType.simpleString()
        )
        cast_columns.append(_cast_or_null(value, sql_type))
        cast_failures.append(
            when(value.isNotNull() & cast_columns[-1].isNull(), target_field.name)
        )
    checked_df = materialize(df).withColumn("unfit_column", coalesce(*cast_failures))
    checked_df.filter(col("unfit_column").isNull()).select(
        *cast_columns
    ).write.insertInto(name)
    return checked_df.filter(col("unfit_column").isNotNull())


def parquet_relation(spark: SparkSession, path: str) -> str:
    """Return a SQL reference to the Parquet table at ``path`` that is independent of the working directory."""
    return f"parquet.{quoted(Folder(spark, path).path)}"


def create_view(
    spark: SparkSession, name: str, query: str, temporary: bool = True
) -> None:
    """Create or replace a view. Its query is resolved on each use, so it reads its tables' current files."""
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {'.'.join(map(quoted, name.split('.')))} AS {query}"
    )

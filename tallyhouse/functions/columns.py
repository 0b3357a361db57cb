"""Helpers for building columns, SQL identifiers and DDL schemas."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide, case-insensitively, with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")

"""Read and write CSV files with headers, preserving special characters and whitespace."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, count, input_file_name

from tallyhouse.functions.columns import to_ddl_schema
from tallyhouse.functions.times import MICROSECOND_FORMATS
from tallyhouse.sources.stored import write_table

# Quotes are escaped by doubling, as in spreadsheets, so a backslash is a literal character.
DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **DIALECT_OPTIONS,
    **MICROSECOND_FORMATS,
    "quoteAll": True,
    "lineSep": "\n",
}

_CORRUPT_RECORD_COLUMN = "malformed_record"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files to a new directory at ``path``."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def csv_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Return a CSV reader that allows line endings to differ between files.

    With ``multi_line``, fields may contain line breaks, so each file is read by a single task.
    """
    return spark.read.options(
        **DIALECT_OPTIONS, multiLine=multi_line, enforceSchema=False
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that does not match ``schema``.

    Empty fields are read as null. If ``schema`` is omitted it is inferred, which takes an extra pass.
    """
    reader = csv_reader(spark, multi_line).option("mode", "FAILFAST")
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.csv(path, schema=to_ddl_schema(schema))
    )


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    types: Sequence[str] | None = None,
    multi_line: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Read CSV files into positional columns ``c1``, ``c2``, etc., and return the DataFrame and header.

    Columns are strings unless ``types`` is given. All files must have the same header, which is
    validated unless it has empty or duplicate names.
    """
    first_record = csv_reader(spark, multi_line).csv(path, header=False).first()
    if first_record is None:
        raise ValueError(f"no header in {path}")
    header = [name or "" for name in first_record]
    types = types or ["string"] * len(header)
    if len(types) != len(header):
        raise ValueError(f"{path} has {len(header)} columns, not {len(types)}")
    positional_names = [f"c{position}" for position in range(1, len(header) + 1)]
    if len({name.lower() for name in header} - {""}) == len(header):
        return (
            read_csv(spark, path, dict(zip(header, types)), multi_line).toDF(
                *positional_names
            ),
            header,
        )
    reader = csv_reader(spark, multi_line).options(mode="FAILFAST", enforceSchema=True)
    return (
        reader.csv(path, schema=to_ddl_schema(dict(zip(positional_names, types)))),
        header,
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    table_path: str,
    malformed_path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load CSV files into a typed table, applying ``transform`` before the write, and return the table.

    Every file's header must match ``schema``. Malformed records are quarantined at ``malformed_path``
    with their source file name. The files are read a second time only if there are malformed records.
    """
    reader = csv_reader(spark)
    raw_df = reader.csv(
        path,
        schema=to_ddl_schema({**schema, _CORRUPT_RECORD_COLUMN: "string"}),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    observation = Observation()
    observed_df = raw_df.observe(
        observation, count(_CORRUPT_RECORD_COLUMN).alias("malformed")
    )
    table_df = write_table(
        transform(
            observed_df.filter(col(_CORRUPT_RECORD_COLUMN).isNull()).drop(
                _CORRUPT_RECORD_COLUMN
            )
        ),
        table_path,
    )
    malformed_df = raw_df.filter(col(_CORRUPT_RECORD_COLUMN).isNotNull()).withColumn(
        "file", input_file_name()
    )
    write_table(
        malformed_df if observation.get["malformed"] else malformed_df.limit(0),
        malformed_path,
    )
    return table_df

"""Bucketize columns of any orderable type by cut points."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_json,
    get,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import quoted


def bucketize_columns(df: DataFrame, cuts: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each column in ``cuts`` with its bucket index. Nulls are preserved.

    Cut points must be distinct, ascending and JSON-encoded. The intervals they define are numbered
    0, 2, 4 and so on, and a value equal to a cut point gets the odd index in between. All values in
    an odd bucket are therefore equal.

    The binary search is unrolled into one projection per step so that it runs as generated code.
    """
    columns, schema = df.columns, df.schema
    index_cols = {name: f"_found_{i}" for i, name in enumerate(cuts)}

    def get_cut_point(name: str, points: Sequence[str]) -> Column:
        points_array = from_json(
            lit(f"[{','.join(points)}]"), ArrayType(schema[name].dataType)
        )
        return get(points_array, index_cols[name])

    def bisect_step(name: str, stride: int) -> Column:
        is_above = col(quoted(name)) > get_cut_point(
            name, cuts[name][stride - 1 :: 2 * stride]
        )
        return col(index_cols[name]) * 2 + when(is_above, 1).otherwise(0)

    def compute_bucket(name: str) -> Column:
        is_cut = col(quoted(name)).eqNullSafe(get_cut_point(name, cuts[name]))
        return when(
            col(quoted(name)).isNotNull(),
            col(index_cols[name]) * 2 + is_cut.cast("int"),
        ).alias(name)

    df = df.withColumns(dict.fromkeys(index_cols.values(), lit(0)))
    for bit in reversed(range(max(map(len, cuts.values())).bit_length())):
        df = df.withColumns(
            {index_cols[name]: bisect_step(name, 1 << bit) for name in cuts}
        )
    # Pass the buckets through a generator to block predicate pushdown into the search steps,
    # each of which would double the size of the filter expression.
    df = df.withColumn(
        "_places", explode_outer(array(struct(*map(compute_bucket, cuts))))
    )
    return df.withColumns({name: col("_places")[name] for name in cuts}).selectExpr(
        *map(quoted, columns)
    )

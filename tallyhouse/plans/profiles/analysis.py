"""Profiling and correlation analysis for a CSV export with an unknown schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    isnull,
    map_from_arrays,
    posexplode,
)

from tallyhouse.functions.columns import string_array_literal
from tallyhouse.functions.parsing import try_parse_cell_sql
from tallyhouse.operators.categories import build_category_dictionary, encode_categories
from tallyhouse.operators.correlation import (
    correlation_matrix,
    correlation_pairs,
    filter_strong_pairs,
)
from tallyhouse.operators.skew import repartition_if_small
from tallyhouse.session import materialize, resolve_output_dir, run_concurrently
from tallyhouse.sources.csv_files import read_csv_by_position
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.stored import write_table

PROFILE_COLUMNS = {"feature": "string", "kind": "string", "missing_fraction": "double"}


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix empty or duplicate names with their position until they are unique (case-insensitive)."""
    unique_names = {}
    for position, name in enumerate(names, 1):
        while not name or name.lower() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _profile_columns(raw_df: DataFrame) -> list[tuple[str, float | None]]:
    """Return the inferred kind (``text`` or ``number``) and null fraction of each string column."""
    is_text = f"cell IS NOT NULL AND {try_parse_cell_sql('cell', 'double')} IS NULL"
    stats_df = (
        raw_df.select(posexplode(array(*raw_df.columns)).alias("position", "cell"))
        .groupBy("position")
        .agg(
            expr(f"IF(bool_or({is_text}), 'text', 'number')"),
            avg(isnull("cell").cast("int")),
        )
    )
    return [(kind, missing) for _, kind, missing in sorted(stats_df.collect())] or [
        ("number", None)
    ] * len(raw_df.columns)


def _encode_as_numeric(raw_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    typed_df = raw_df.selectExpr(
        *(
            name if kind == "text" else f"double({name}) AS {name}"
            for name, kind in zip(raw_df.columns, kinds)
        )
    )
    return (
        encode_categories(typed_df, materialize(build_category_dictionary(typed_df)))
        if "text" in kinds
        else typed_df
    )


def analyse_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    threshold: float = 0.5,
    multi_line: bool = True,
) -> DataFrame:
    """Return the correlation of every ordered column pair, with the first column's kind and missing fraction.

    A column is numeric if every non-empty value is a finite decimal number. Other columns are
    treated as text and label-encoded in sorted order, with -1 for missing values. The job writes
    the column ``profile``, the ``correlation_matrix``, and the ``strong_pairs`` whose correlation
    is above ``threshold``. Disable ``multi_line`` if no field contains a line break, so that large
    files can be split across tasks.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    csv_df, header = read_csv_by_position(spark, csv_path, multi_line=multi_line)
    raw_df = materialize(repartition_if_small(csv_df))
    *names, label_col = _deduplicate_column_names([*header, "feature"])
    column_stats = _profile_columns(raw_df)
    profile = create_literal_df(
        spark,
        [(name, *stats) for name, stats in zip(names, column_stats)],
        PROFILE_COLUMNS,
    )
    positional_pairs = materialize(
        correlation_pairs(
            _encode_as_numeric(raw_df, [kind for kind, _ in column_stats])
        )
    )

    def restore_feature_names(df: DataFrame, *feature_cols: str) -> DataFrame:
        name_map = map_from_arrays(
            string_array_literal(raw_df.columns), string_array_literal(names)
        )
        return df.withColumns(
            {feature_col: name_map[col(feature_col)] for feature_col in feature_cols}
        )

    pairs = restore_feature_names(positional_pairs, "feature_a", "feature_b")
    matrix = restore_feature_names(
        correlation_matrix(positional_pairs, raw_df.columns), "feature"
    ).toDF(label_col, *names)
    run_concurrently(
        spark,
        lambda: write_table(profile, f"{output_dir}/profile"),
        lambda: write_table(matrix, f"{output_dir}/correlation_matrix"),
        lambda: write_table(
            filter_strong_pairs(pairs, threshold), f"{output_dir}/strong_pairs"
        ),
    )
    # The profile has only one row per column, so it is small enough to broadcast.
    enriched_pairs = pairs.join(
        broadcast(profile.toDF(*(f"{name}_a" for name in PROFILE_COLUMNS))), "feature_a"
    )
    return enriched_pairs.select(
        "feature_a", "feature_b", "kind_a", "missing_fraction_a", "n", "r"
    )

"""Build co-occurrence networks from a wide table of ranked choices with one column per option.

A cell is selected unless it is null, NaN, zero, or a string that is blank or ``0``. Each respondent's
selections are packed into bitmasks, which are aggregated into one adjacency matrix row per selected
option. The table is scanned once and no pairs are generated, so only a few rows per network are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import quoted, string_array_literal

# Scores a selected cell from its text and numeric values, one of which is null.
Score = Callable[[Column, Column], Column]

_WORD_BITS = 64


def _bitmask_column_name(position: int) -> str:
    return f"bits_{position // _WORD_BITS}"


def _bit_mask_sql(position: int | str) -> str:
    return f"shiftleft(1L, {position} % {_WORD_BITS})"


def _is_selected_sql(name: str, sql_type: str) -> str:
    return (
        f"trim({quoted(name)}) NOT IN ('', '0')"
        if sql_type == "string"
        else f"nanvl({quoted(name)}, 0) != 0"
    )


def _value_at_position_sql(columns: Mapping[int, str]) -> str:
    """Return SQL that selects the column mapped to the row's ``position``, or null if there is none."""
    branches = " ".join(
        f"WHEN {position} THEN {quoted(name)}" for position, name in columns.items()
    )
    return f"CASE position {branches} END" if columns else "NULL"


def _unpivot_with_bitmasks(
    df: DataFrame, options: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `unpivot_selected_cells` with bitmasks of all the respondent's selections.

    Every respondent, including those with no selections, also gets a row with a null ``position``.
    """
    dtypes = dict(df.dtypes)
    bitmask_terms = defaultdict(list)
    text_columns = {}
    number_columns = {}
    for position, name in enumerate(options):
        bitmask_terms[_bitmask_column_name(position)].append(
            f"IF({_is_selected_sql(name, dtypes[name])}, {_bit_mask_sql(position)}, 0L)"
        )
        (text_columns if dtypes[name] == "string" else number_columns)[position] = name
    packed_df = df.selectExpr(
        "*",
        *(
            f"{' | '.join(terms)} AS {mask_name}"
            for mask_name, terms in bitmask_terms.items()
        ),
    )
    exploded_df = packed_df.selectExpr(
        "*", f"explode(array_append(sequence(0, {len(options) - 1}), NULL)) AS position"
    )
    mask_branches = " ".join(
        f"WHEN position < {(index + 1) * _WORD_BITS} THEN {mask_name}"
        for index, mask_name in enumerate(bitmask_terms)
    )
    return exploded_df.filter(
        f"position IS NULL OR CASE {mask_branches} END & {_bit_mask_sql('position')} != 0"
    ).selectExpr(
        *map(quoted, id_columns),
        *bitmask_terms,
        "position",
        f"string({_value_at_position_sql(text_columns)}) AS text",
        f"double({_value_at_position_sql(number_columns)}) AS number",
    )


def unpivot_selected_cells(
    df: DataFrame, options: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per selected cell with ``id_columns``, the option's ``position``, and its ``text`` or ``number``."""
    return (
        _unpivot_with_bitmasks(df, options, id_columns)
        .filter("position IS NOT NULL")
        .select(*id_columns, "position", "text", "number")
    )


def _aggregate_per_option(
    agg_function: str, value_sql: str, options: Sequence[str]
) -> Column:
    """Return an array of ``agg_function(value_sql)`` per option, over the rows that selected that option."""
    agg_exprs = [
        f"{agg_function}(IF({_bitmask_column_name(i)} & {_bit_mask_sql(i)} != 0, {value_sql}, NULL))"
        for i in range(len(options))
    ]
    return expr(f"array({', '.join(agg_exprs)})")


def build_networks(
    df: DataFrame,
    options: Sequence[str],
    keys: Sequence[str] = (),
    score: Score | None = None,
    unselected_score: int = 0,
    node_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per respondent group, with a ``nodes`` array holding one struct per option, in order.

    Each struct has the ``node`` name, its selection count (``chosen``), its total score (``weight``)
    and its co-occurrence count with each other option (``links``). Nodes are named after their
    columns unless ``node_names`` is given.
    """
    cell_score = score(col("text"), col("number")) if score else lit(0)
    option_stats_df = (
        _unpivot_with_bitmasks(df, options, keys)
        .withColumn("points", cell_score)
        .groupBy(*keys, "position")
        .agg(
            count_if(col("position").isNull()).alias("respondents"),
            F.sum("points").alias("points"),
            _aggregate_per_option("count", "1", options).alias("together"),
        )
    )
    # The collected map is bounded: at most one entry per option, regardless of the number of respondents.
    map_entry = when(
        col("position").isNotNull(), struct("position", struct("points", "together"))
    )
    group_stats_df = option_stats_df.groupBy(*keys).agg(
        zeroifnull(F.sum("respondents")).alias("respondents"),
        map_from_entries(collect_list(map_entry)).alias("tallies"),
    )

    def build_node(name: Column, position: Column) -> Column:
        stats = try_element_at("tallies", position)
        cooccurrences = coalesce(stats["together"], array_repeat(lit(0), len(options)))
        selected_count = cooccurrences[position]
        weight = (
            coalesce(stats["points"], lit(0))
            + (col("respondents") - selected_count) * unselected_score
        )
        links = transform(
            cooccurrences, lambda count, i: when(i != position, count).otherwise(0)
        )
        return struct(
            name.alias("node"),
            selected_count.alias("chosen"),
            weight.alias("weight"),
            links.alias("links"),
        )

    return group_stats_df.select(
        *keys,
        transform(string_array_literal(node_names or options), build_node).alias(
            "nodes"
        ),
    )


def build_dated_edges(
    df: DataFrame, options: Sequence[str], keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return each group's co-occurring options ``n1``, ``n2`` with their count (``weight``) and ``latest`` time."""
    option_stats_df = (
        _unpivot_with_bitmasks(df, options, [*keys, time_column])
        .groupBy(*keys, "position")
        .agg(
            _aggregate_per_option("count", "1", options).alias("together"),
            _aggregate_per_option("max", quoted(time_column), options).alias("latest"),
        )
    )
    edges_df = option_stats_df.select(
        "*", posexplode_outer("together").alias("other", "weight")
    )
    return edges_df.filter("other > position AND weight > 0").select(
        *keys,
        string_array_literal(options)[col("position")].alias("n1"),
        string_array_literal(options)[col("other")].alias("n2"),
        "weight",
        col("latest")[col("other")].alias("latest"),
    )

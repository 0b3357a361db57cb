"""The survey export layout, and results computed directly from the answer cells.

Respondents rank options in three bands (1-5, 6-10, 11-15), one per question. Two sheets export
one band each and a third exports all bands. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    split,
)

from tallyhouse.functions.columns import string_array_literal
from tallyhouse.functions.ranks import (
    HIGH_ABOVE,
    LOW_BELOW,
    SIGNED_POINTS,
    parse_number_list,
    parse_integer_rank,
)
from tallyhouse.operators.choices import (
    build_networks,
    unpivot_selected_cells,
    build_dated_edges,
)
from tallyhouse.operators.graphs import edge_table
from tallyhouse.session import resolve_output_dir, run_concurrently
from tallyhouse.sources.inputs import create_literal_df, read_input
from tallyhouse.sources.stored import LoadId, VersionedTable, write_table
from tallyhouse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_stream,
    stream_input_table,
)

FIRST_BAND_SHEET = "ranks_1_5"
LAST_BAND_SHEET = "ranks_11_15"
FULL_SHEET = "all_ranks"
# The inclusive rank range of each sheet.
RANK_BANDS = {FIRST_BAND_SHEET: (1, 5), LAST_BAND_SHEET: (11, 15), FULL_SHEET: (1, 15)}
# Options are identified by position (columns 4 to 48 of an export), not by name.
OPTION_COLUMN_SLICE = slice(3, 48)


def option_columns(answers: DataFrame) -> list[str]:
    return answers.columns[OPTION_COLUMN_SLICE]


def cooccurrence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who selected each pair of options, per sheet, including zero counts."""
    answers = read_input(spark, data_dir, "survey_answers")
    return edge_table(
        build_networks(answers, option_columns(answers), ["sheet"]), min_weight=0
    )


def _aggregate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("sheet", "n1", "n2").agg(
        F.sum("weight").alias("weight"),
        F.max("last_submitted_at").alias("last_submitted_at"),
    )


def cooccurrence_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update ``edges`` with the co-occurrence count and latest submission per sheet and option pair."""
    output_dir = resolve_output_dir(spark, output_dir)
    edges_table = VersionedTable(spark, f"{output_dir}/edges")

    def merge_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        batch_edges = build_dated_edges(
            batch_df, option_columns(batch_df), ["sheet"], "submitted_at"
        )
        edges_table.merge(
            batch_edges.withColumnRenamed("latest", "last_submitted_at"),
            _aggregate_edges,
            load_id,
        )

    answers = stream_input_table(spark, data_dir, "survey_answers", pace)
    return run_stream(answers, merge_batch, edges_table, f"{output_dir}/progress", pace)


def signed_score_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option's signed score from all ranks in the full export. Blanks are not penalized."""
    answers = read_input(spark, data_dir, "survey_answers").filter(
        col("sheet") == FULL_SHEET
    )
    options = option_columns(answers)
    cells = unpivot_selected_cells(answers, options)
    ranks = cells.select(
        "position", explode(parse_number_list(col("text"), col("number"))).alias("rank")
    )
    rank_counts = (
        ranks.filter(col("rank") != 0)
        .groupBy("position")
        .agg(
            count_if(col("rank") < LOW_BELOW).alias("low_ranks"),
            count_if(col("rank") > HIGH_ABOVE).alias("high_ranks"),
        )
    )
    nodes = create_literal_df(
        spark, list(enumerate(options)), {"position": "int", "node": "string"}
    )
    # Safe to broadcast: there is at most one row per option.
    node_counts = (
        nodes.join(broadcast(rank_counts), "position", "left")
        .drop("position")
        .fillna(0)
    )
    return node_counts.withColumn(
        "score", (col("high_ranks") - col("low_ranks")) * SIGNED_POINTS
    )


def survey_ranks_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per valid rank to ``ranks`` and invalid tokens to ``invalid_pieces``, and return the ranks."""
    answers, output_dir = read_input(
        spark, data_dir, "survey_answers"
    ), resolve_output_dir(spark, output_dir)
    options = option_columns(answers)
    id_columns = ["respondent_id", "cohort_id", "sheet"]
    cells = unpivot_selected_cells(answers, options, id_columns)
    tokens = cells.withColumn("piece", explode_outer(split("text", ","))).select(
        *id_columns,
        string_array_literal(options)[col("position")].alias("node"),
        parse_integer_rank(col("piece"), col("number"), *RANK_BANDS[FULL_SHEET]).alias(
            "rank_given"
        ),
        coalesce("piece", col("number").cast("string")).alias("piece"),
    )
    is_valid = col("rank_given").isNotNull()
    ranks, _ = run_concurrently(
        spark,
        lambda: write_table(
            tokens.filter(is_valid).drop("piece"), f"{output_dir}/ranks"
        ),
        lambda: write_table(
            tokens.filter(~is_valid).drop("rank_given"), f"{output_dir}/invalid_pieces"
        ),
    )
    return ranks

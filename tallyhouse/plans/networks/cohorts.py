"""One co-occurrence network per sheet and cohort. Answers with a null cohort form a separate group."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions.ranks import band_points
from tallyhouse.operators.choices import build_networks
from tallyhouse.operators.graphs import (
    connected_components,
    edge_table,
    node_table,
    page_rank,
    spring_layout,
)
from tallyhouse.plans.networks.answers import (
    RANK_BANDS,
    FIRST_BAND_SHEET,
    LAST_BAND_SHEET,
    option_columns,
)
from tallyhouse.session import materialize, resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import write_table

COHORT_KEYS = ["sheet", "cohort_id"]


def _build_cohort_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = read_input(spark, data_dir, "survey_answers")
    return build_networks(answers, option_columns(answers), COHORT_KEYS)


def cohort_networks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each cohort's selected options in the two single-band sheets, weighted by priority.

    Also writes the ``edges`` table.
    """
    sheet = col("sheet")
    answers = read_input(spark, data_dir, "survey_answers").filter(
        sheet.isin(FIRST_BAND_SHEET, LAST_BAND_SHEET)
    )
    first_rank, last_rank = (
        when(sheet == FIRST_BAND_SHEET, first_band_bound).otherwise(last_band_bound)
        for first_band_bound, last_band_bound in zip(
            RANK_BANDS[FIRST_BAND_SHEET], RANK_BANDS[LAST_BAND_SHEET]
        )
    )
    score = partial(band_points, first=first_rank, last=last_rank)
    networks = materialize(
        build_networks(answers, option_columns(answers), COHORT_KEYS, score)
    )
    write_table(edge_table(networks), f"{resolve_output_dir(spark, output_dir)}/edges")
    return node_table(networks, chosen_only=True).drop("edge_weight_sum")


def cohort_option_components(
    spark: SparkSession, data_dir: str, min_together: int = 2
) -> DataFrame:
    """Return the connected components of each cohort's network.

    Two options are connected if at least ``min_together`` respondents selected both.
    """
    return connected_components(_build_cohort_networks(spark, data_dir), min_together)


def cohort_option_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted PageRank of each option in its cohort's network."""
    return page_rank(_build_cohort_networks(spark, data_dir))


def cohort_network_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic force-directed coordinates in [-1, 1] for each cohort's selected options."""
    return spring_layout(_build_cohort_networks(spark, data_dir))

"""Build plot-ready networks from CSV exports of the survey.

Option columns are selected by position and named from the CSV header. ``column_types`` lists the
SQL types of all columns in the export. Disable ``multi_line`` if no cell contains a line break, so
that a large file can be split across tasks.

Each network is written as two tables: ``nodes``, which includes isolated options, and ``edges``,
which has a width column and omits pairs that never co-occur.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.ranks import SIGNED_POINTS, band_points, signed_points
from tallyhouse.operators.choices import Score, build_networks
from tallyhouse.operators.graphs import adjacency_table, edge_table
from tallyhouse.plans.networks.answers import (
    RANK_BANDS,
    FIRST_BAND_SHEET,
    FULL_SHEET,
    LAST_BAND_SHEET,
    OPTION_COLUMN_SLICE,
)
from tallyhouse.session import materialize, resolve_output_dir, run_concurrently
from tallyhouse.sources.csv_files import read_csv_by_position
from tallyhouse.sources.schemas import SURVEY_ANSWERS
from tallyhouse.sources.stored import write_table

DEFAULT_COLUMN_TYPES = tuple(SURVEY_ANSWERS.values())
# Node marker area per priority point and per neighbour.
SIZE_PER_POINT = 400
SIZE_PER_NEIGHBOUR = 200


class _PlotConfig(NamedTuple):
    """Cell scoring rules and the SQL expressions for node size and colour."""

    score: Score
    unchosen_score: int
    size: str
    color: str


_SIGNED_PLOT_CONFIG = _PlotConfig(
    signed_points, -SIGNED_POINTS, f"degree * {SIZE_PER_NEIGHBOUR}", "scaled_weight"
)


def _priority_plot_config(first_rank: int, last_rank: int) -> _PlotConfig:
    return _PlotConfig(
        partial(band_points, first=first_rank, last=last_rank),
        0,
        f"weight * {SIZE_PER_POINT}",
        "degree",
    )


def _write_network(
    spark: SparkSession,
    csv_path: str,
    config: _PlotConfig,
    output_dir: str,
    column_types: Sequence[str],
    multi_line: bool,
) -> DataFrame:
    """Write the nodes and edges of one export and return the stored nodes."""
    answers, header = read_csv_by_position(spark, csv_path, column_types, multi_line)
    option_cols = answers.columns[OPTION_COLUMN_SLICE]
    option_names = header[OPTION_COLUMN_SLICE]
    network = materialize(
        build_networks(
            answers, option_cols, (), config.score, config.unchosen_score, option_names
        )
    )
    nodes = adjacency_table(network).selectExpr(
        f"position + {OPTION_COLUMN_SLICE.start + 1} AS column_no",
        "* EXCEPT (position, scaled_weight)",
        f"{config.size} AS node_size",
        f"{config.color} AS node_color",
    )
    stored_nodes, _ = run_concurrently(
        spark,
        lambda: write_table(nodes, f"{output_dir}/nodes"),
        lambda: write_table(
            edge_table(network).withColumn("width", col("weight")),
            f"{output_dir}/edges",
        ),
    )
    return stored_nodes


def priority_network(
    spark: SparkSession,
    csv_path: str,
    first_rank: int,
    last_rank: int,
    output_dir: str | None = None,
    column_types: Sequence[str] = DEFAULT_COLUMN_TYPES,
    multi_line: bool = True,
) -> DataFrame:
    """Return the nodes of a single-band export, sized by priority and coloured by degree."""
    config = _priority_plot_config(first_rank, last_rank)
    output_dir = resolve_output_dir(spark, output_dir)
    nodes = _write_network(
        spark, csv_path, config, output_dir, column_types, multi_line
    )
    return nodes.select(
        "node", "weight", "degree", "edge_weight_sum", "node_size", "node_color"
    )


def signed_score_network(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    column_types: Sequence[str] = DEFAULT_COLUMN_TYPES,
    multi_line: bool = True,
) -> DataFrame:
    """Return the nodes of the full export, sized by degree and coloured by signed score.

    An option that a respondent left blank is scored as a low rank.
    """
    nodes = _write_network(
        spark,
        csv_path,
        _SIGNED_PLOT_CONFIG,
        resolve_output_dir(spark, output_dir),
        column_types,
        multi_line,
    )
    return nodes.select("node", "weight", "degree", "node_size", "node_color")


def survey_networks(
    spark: SparkSession,
    first_band_csv: str,
    last_band_csv: str,
    full_csv: str,
    output_dir: str | None = None,
    column_types: Sequence[str] = DEFAULT_COLUMN_TYPES,
    multi_line: bool = True,
) -> DataFrame:
    """Write the networks of all three exports by ``sheet`` and return their nodes with adjacency lists."""
    output_dir = resolve_output_dir(spark, output_dir)
    exports = [
        (
            FIRST_BAND_SHEET,
            first_band_csv,
            _priority_plot_config(*RANK_BANDS[FIRST_BAND_SHEET]),
        ),
        (
            LAST_BAND_SHEET,
            last_band_csv,
            _priority_plot_config(*RANK_BANDS[LAST_BAND_SHEET]),
        ),
        (FULL_SHEET, full_csv, _SIGNED_PLOT_CONFIG),
    ]

    def process_export(sheet: str, csv_path: str, config: _PlotConfig) -> DataFrame:
        nodes = _write_network(
            spark, csv_path, config, f"{output_dir}/{sheet}", column_types, multi_line
        )
        node_cols = [
            "column_no",
            "node",
            "weight",
            "degree",
            "node_size",
            col("node_color").cast("double"),
        ]
        return nodes.select(
            lit(sheet).alias("sheet"), *node_cols, "neighbours", "edge_weights"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(process_export, *export) for export in exports)
        ),
    )

import math
from collections import defaultdict
from datetime import UTC, datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.choices import build_networks
from tallyhouse.operators.graphs import edge_table
from tallyhouse.plans import networks
from tallyhouse.plans.networks import sql
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.stored import read_table
from tests.support import (
    assert_matches_sql,
    append_input_rows,
    parametrize_jobs,
    read_input_rows,
    collect_sorted_tuples,
)


def make_survey_answer(sheet="all_ranks", cohort_id=1, **cells):
    submitted_at = datetime(2024, 6, 3, tzinfo=UTC)
    return {
        "respondent_id": 7,
        "cohort_id": cohort_id,
        "sheet": sheet,
        "submitted_at": submitted_at,
        **cells,
    }


def export_sheet(spark, data_dir, sheet, output_dir):
    write_csv(
        read_input(spark, data_dir, "survey_answers").filter(col("sheet") == sheet),
        str(output_dir),
    )
    return str(output_dir)


def is_selected(cell):
    if isinstance(cell, str):
        return cell.strip(" ") not in ("", "0")
    return cell is not None and cell != 0 and not math.isnan(cell)


def count_cooccurrences_by_cohort(data_dir):
    """Return the co-occurrence counts of each selected option, keyed by ``(sheet, cohort_id)``."""
    cohorts = defaultdict(dict)
    for row in read_input_rows(data_dir, "survey_answers"):
        selected = [
            name
            for name, cell in row.items()
            if name.startswith("opt_") and is_selected(cell)
        ]
        for node in selected:
            edge_weights = cohorts[row["sheet"], row["cohort_id"]].setdefault(
                node, defaultdict(int)
            )
            for neighbour in set(selected) - {node}:
                edge_weights[neighbour] += 1
    return cohorts


@parametrize_jobs(
    {
        networks.cooccurrence_edges: sql.ALL_EDGES,
        networks.cooccurrence_stream: sql.DATED_EDGES,
        networks.signed_score_answered: sql.ANSWERED_SCORES,
        networks.survey_ranks_long: sql.RANKS_GIVEN,
        networks.cohort_networks: sql.COHORT_NODES,
        networks.cohort_option_components: sql.COHORT_COMPONENTS,
    }
)
def test_job_matches_reference_sql(compare_on_every_input, job, query):
    compare_on_every_input(job, query)


@pytest.mark.parametrize(
    ("first", "last", "query"),
    [(1, 5, sql.FIRST_BAND_NODES), (11, 15, sql.LAST_BAND_NODES)],
    ids=["first", "last"],
)
def test_priority_network_matches_reference_sql(
    spark, data_dir, tmp_path, first, last, query
):
    sheet = f"ranks_{first}_{last}"
    csv_path = export_sheet(spark, data_dir, sheet, tmp_path / "csv")
    assert_matches_sql(
        networks.priority_network(spark, csv_path, first, last, f"{tmp_path}/out"),
        query,
        data_dir,
    )
    edges_sql = f"SELECT n1, n2, weight, weight AS width FROM ({sql.DATED_EDGES}) WHERE sheet = '{sheet}'"
    assert_matches_sql(read_table(spark, f"{tmp_path}/out/edges"), edges_sql, data_dir)


def test_signed_network_matches_reference_sql(spark, data_dir, tmp_path):
    csv_path = export_sheet(spark, data_dir, "all_ranks", tmp_path / "csv")
    assert_matches_sql(
        networks.signed_score_network(spark, csv_path, f"{tmp_path}/out"),
        sql.SIGNED_NODES,
        data_dir,
    )
    edges_sql = f"SELECT n1, n2, weight, weight AS width FROM ({sql.DATED_EDGES}) WHERE sheet = 'all_ranks'"
    assert_matches_sql(read_table(spark, f"{tmp_path}/out/edges"), edges_sql, data_dir)


def test_survey_networks_matches_reference_sql(spark, awkward_dir, tmp_path):
    paths = [
        export_sheet(spark, awkward_dir, sheet, tmp_path / sheet)
        for sheet in ("ranks_1_5", "ranks_11_15", "all_ranks")
    ]
    assert_matches_sql(
        networks.survey_networks(spark, *paths), sql.EXPORT_NODES, awkward_dir
    )


def test_node_names_preserve_arbitrary_csv_headers(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'id,,,"Q.1, ""a""",Same,same\n1,,,1,2,\n2,,,5,1,3\n'
    )
    csv_options = {"column_types": ["string"] * 4 + ["double"] * 2, "multi_line": False}
    networks.priority_network(
        spark, f"{tmp_path}/export.csv", 1, 5, f"{tmp_path}/out", **csv_options
    )
    nodes_df = read_table(spark, f"{tmp_path}/out/nodes")
    assert collect_sorted_tuples(
        nodes_df, "column_no", "node", "weight", "neighbours", "edge_weights"
    ) == [
        (4, 'Q.1, "a"', 6, ["Same", "same"], [2, 1]),
        (5, "Same", 9, ['Q.1, "a"', "same"], [2, 1]),
        (6, "same", 3, ['Q.1, "a"', "Same"], [1, 1]),
    ]


def test_edges_are_stored_per_cohort(spark, tmp_path):
    option_pair = {"opt_01": "1", "opt_11": 99}
    rows = [
        *[make_survey_answer("ranks_1_5", **option_pair)] * 2,
        make_survey_answer("ranks_1_5", None, **option_pair, opt_12=0),
        make_survey_answer(**option_pair),
    ]
    networks.cohort_networks(
        spark,
        append_input_rows(tmp_path / "in", "survey_answers", rows),
        f"{tmp_path}/out",
    )
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/out/edges")) == [
        ("ranks_1_5", None, "opt_01", "opt_11", 1),
        ("ranks_1_5", 1, "opt_01", "opt_11", 2),
    ]


def test_only_answered_score_distinguishes_blanks_and_single_text_ranks(
    spark, tmp_path
):
    rows = [
        make_survey_answer(opt_01=text, opt_11=number)
        for text, number in [("3,12", 1), ("11,12,13", 12), ("14", 8)]
    ]
    data_dir = append_input_rows(
        tmp_path / "in", "survey_answers", [*rows, make_survey_answer()]
    )
    signed_df = networks.signed_score_network(
        spark, export_sheet(spark, data_dir, "all_ranks", tmp_path / "csv")
    )
    weights = dict(collect_sorted_tuples(signed_df, "node", "weight"))
    scores = dict(
        collect_sorted_tuples(
            networks.signed_score_answered(spark, data_dir), "node", "score"
        )
    )
    assert (weights["opt_01"], weights["opt_11"], weights["opt_45"]) == (5, -5, -20)
    assert (scores["opt_01"], scores["opt_11"], scores["opt_45"]) == (20, 0, 0)


def test_invalid_rank_tokens_are_quarantined_and_valid_tokens_kept(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path / "in",
        "survey_answers",
        [make_survey_answer(opt_01="x, 7,", opt_02="0", opt_11=2.5, opt_12=15)],
    )
    ranks_df = networks.survey_ranks_long(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_tuples(ranks_df, "node", "rank_given") == [
        ("opt_01", 7),
        ("opt_12", 15),
    ]
    invalid_df = read_table(spark, f"{tmp_path}/out/invalid_pieces")
    assert collect_sorted_tuples(invalid_df, "respondent_id", "node", "piece") == [
        (7, "opt_01", ""),
        (7, "opt_01", "x"),
        (7, "opt_11", "2.5"),
    ]


def test_centrality_satisfies_pagerank_equation(spark, data_dir):
    ranks_by_cohort = defaultdict(dict)
    for sheet, cohort_id, node, centrality in networks.cohort_option_centrality(
        spark, data_dir
    ).collect():
        ranks_by_cohort[sheet, cohort_id][node] = centrality
    cohorts = count_cooccurrences_by_cohort(data_dir)
    assert set(ranks_by_cohort) <= set(cohorts)
    for cohort, adjacency in cohorts.items():
        ranks = ranks_by_cohort[cohort]
        assert set(ranks) == {node for node in adjacency if adjacency[node]}
        for node in ranks:
            inflow = sum(
                ranks[neighbour] * weight / sum(adjacency[neighbour].values())
                for neighbour, weight in adjacency[node].items()
            )
            assert ranks[node] == pytest.approx(
                0.15 / len(ranks) + 0.85 * inflow, abs=1e-12
            )


def test_path_graph_forms_single_connected_component(spark, tmp_path):
    cells = [
        (f"opt_{number:02}", "1" if number <= 10 else 1) for number in range(1, 46)
    ]
    data_dir = append_input_rows(
        tmp_path,
        "survey_answers",
        [make_survey_answer(**dict(cells[i : i + 2])) for i in range(44)],
    )
    components_df = networks.cohort_option_components(spark, data_dir, min_together=1)
    assert (
        collect_sorted_tuples(components_df, "component", "component_size")
        == [("opt_01", 45)] * 45
    )


def test_layout_assigns_distinct_position_to_every_selected_option(spark, data_dir):
    positions = defaultdict(dict)
    for sheet, cohort_id, node, x, y in networks.cohort_network_layout(
        spark, data_dir
    ).collect():
        assert abs(x) <= 1 and abs(y) <= 1
        positions[sheet, cohort_id][node] = (x, y)
    assert {cohort: set(nodes) for cohort, nodes in positions.items()} == {
        cohort: set(nodes)
        for cohort, nodes in count_cooccurrences_by_cohort(data_dir).items()
    }
    assert all(
        math.dist(*pair) > 0.01
        for nodes in positions.values()
        for pair in combinations(nodes.values(), 2)
    )


def test_layout_separates_clusters_independently_of_other_cohorts(spark, tmp_path):
    clusters = [
        ("opt_11", "opt_13", "opt_15", "opt_17"),
        ("opt_12", "opt_14", "opt_16", "opt_18"),
    ]

    def append_and_compute_layout(*rows):
        layout_df = networks.cohort_network_layout(
            spark, append_input_rows(tmp_path, "survey_answers", rows)
        )
        return {
            row.node: (row.x, row.y)
            for row in layout_df.collect()
            if row.cohort_id == 1
        }

    positions = append_and_compute_layout(
        *(make_survey_answer(**dict.fromkeys(cluster, 1)) for cluster in clusters)
    )
    max_cluster_diameter = max(
        math.dist(positions[a], positions[b])
        for cluster in clusters
        for a, b in combinations(cluster, 2)
    )
    assert max_cluster_diameter < min(
        math.dist(positions[a], positions[b]) for a in clusters[0] for b in clusters[1]
    )
    assert append_and_compute_layout(
        make_survey_answer(cohort_id=2, opt_11=1, opt_12=1)
    ) == {node: pytest.approx(positions[node]) for node in positions}


def test_build_networks_supports_over_64_options_and_special_character_names(spark):
    options = [f"choice {number}.`x`" for number in range(70)]
    selected_indices = [0, 63, 64, 69]
    answers_df = spark.range(3).select(
        *(lit(int(i in selected_indices)).alias(name) for i, name in enumerate(options))
    )
    edges_df = edge_table(build_networks(answers_df, options))
    assert collect_sorted_tuples(edges_df) == sorted(
        (options[a], options[b], 3) for a, b in combinations(selected_indices, 2)
    )

"""Independent DuckDB SQL reference queries that define the expected network results."""

_OPTIONS = (
    "(SELECT printf('opt_%02d', number) AS node FROM range(1, 46) numbers(number))"
)

_CELL_LIST = ", ".join(
    (
        f"{{'node': 'opt_{n:02}', 'text': opt_{n:02}, 'number': NULL::DOUBLE}}"
        if n <= 10
        else f"{{'node': 'opt_{n:02}', 'text': NULL::VARCHAR, 'number': opt_{n:02}}}"
    )
    for n in range(1, 46)
)

_SELECTED_OPTIONS = f"""(
    SELECT * EXCLUDE (cells), [cell.node FOR cell IN cells] AS nodes, unnest(cells, recursive := true)
    FROM (
        SELECT respondent_id, cohort_id, sheet, submitted_at, [
            cell FOR cell IN [{_CELL_LIST}]
            IF trim(cell.text, ' ') NOT IN ('', '0') OR cell.number NOT IN (0, 'NaN'::DOUBLE)
        ] AS cells
        FROM survey_answers
    )
)"""

_CO_OCCURRENCES = f"(SELECT * FROM (SELECT *, unnest(nodes) AS other FROM {_SELECTED_OPTIONS}) WHERE other != node)"

_COHORT_EDGES = f"(SELECT sheet, cohort_id, node, other, count(*) AS weight FROM {_CO_OCCURRENCES} GROUP BY ALL)"


def _parse_number_sql(text: str, pattern: str = "[+-]?[0-9]+") -> str:
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {text}::DOUBLE END"


def _band_points_sql(last: str) -> str:
    points = f"({last} + 1 - coalesce(number, {_parse_number_sql('text', '[0-9]+')}))"
    return f"CASE WHEN {points} IN (1, 2, 3, 4, 5) THEN {points}::INT ELSE 0 END"


def _signed_points_sql(rank: str) -> str:
    return f"CASE WHEN {rank} < 6 THEN -5 WHEN {rank} > 10 THEN 5 ELSE 0 END"


def _min_max_scale_sql(window: str) -> str:
    min_weight = f"min(weight) OVER ({window})"
    max_weight = f"max(weight) OVER ({window})"
    return (
        f"coalesce((weight - {min_weight}) / nullif({max_weight} - {min_weight}, 0), 0)"
    )


DATED_EDGES = f"""
SELECT sheet, node AS n1, other AS n2, count(*) AS weight, max(submitted_at) AS last_submitted_at
FROM {_CO_OCCURRENCES} WHERE node < other GROUP BY ALL"""

ALL_EDGES = f"""
SELECT sheet, n1, n2, coalesce(weight, 0) AS weight
FROM (
    SELECT sheet, printf('opt_%02d', a) AS n1, printf('opt_%02d', unnest(range(a + 1, 46))) AS n2
    FROM (SELECT sheet, unnest(range(1, 46)) AS a FROM (SELECT DISTINCT sheet FROM survey_answers))
) LEFT JOIN ({DATED_EDGES}) USING (sheet, n1, n2)"""


def _nodes_sql(sheet: str, points: str) -> str:
    return f"""(
    SELECT node, coalesce(points, 0)::BIGINT AS points, coalesce(chosen, 0) AS chosen,
        coalesce(degree, 0) AS degree, coalesce(meetings, 0) AS meetings
    FROM {_OPTIONS} LEFT JOIN (
        SELECT node, sum({points}) AS points, count(*) AS chosen
        FROM {_SELECTED_OPTIONS} WHERE sheet = '{sheet}' GROUP BY node
    ) USING (node) LEFT JOIN (
        SELECT node, count(DISTINCT other) AS degree, count(*) AS meetings
        FROM {_CO_OCCURRENCES} WHERE sheet = '{sheet}' GROUP BY node
    ) USING (node)
)"""


def _priority_nodes_sql(sheet: str, last: str) -> str:
    return f"""
SELECT node, points AS weight, degree, meetings AS edge_weight_sum, 400 * points AS node_size,
    degree AS node_color
FROM {_nodes_sql(sheet, _band_points_sql(last))}"""


FIRST_BAND_NODES = _priority_nodes_sql("ranks_1_5", "5")

LAST_BAND_NODES = _priority_nodes_sql("ranks_11_15", "15")

_SIGNED_POINTS = f"""if(
    contains(text, ','),
    {_signed_points_sql(_parse_number_sql("split_part(text, ',', 1)"))} + {_signed_points_sql(_parse_number_sql("split_part(text, ',', 2)"))},
    {_signed_points_sql("number")}
)"""

SIGNED_NODES = f"""
SELECT node, weight, degree, 200 * degree AS node_size, {_min_max_scale_sql("")} AS node_color
FROM (
    SELECT *, points - 5 * ((SELECT count(*) FROM survey_answers WHERE sheet = 'all_ranks') - chosen) AS weight
    FROM {_nodes_sql("all_ranks", _SIGNED_POINTS)}
)"""

EXPORT_NODES = f"""
WITH nodes AS (
    SELECT 'ranks_1_5' AS sheet, * EXCLUDE (edge_weight_sum) FROM ({FIRST_BAND_NODES})
    UNION ALL SELECT 'ranks_11_15', * EXCLUDE (edge_weight_sum) FROM ({LAST_BAND_NODES})
    UNION ALL SELECT 'all_ranks', * FROM ({SIGNED_NODES})
), links AS (
    SELECT sheet, node, list(other ORDER BY other) AS others, list(meetings ORDER BY other) AS meetings
    FROM (SELECT sheet, node, other, count(*) AS meetings FROM {_CO_OCCURRENCES} GROUP BY ALL) GROUP BY ALL
)
SELECT sheet, node[5:]::INT + 3 AS column_no, node, weight, degree, node_size, node_color,
    coalesce(others, []) AS neighbours, coalesce(meetings, []) AS edge_weights
FROM nodes LEFT JOIN links USING (sheet, node)"""

_CELL_TOKENS = f"(SELECT *, unnest(coalesce(string_split(text, ','), [NULL])) AS piece FROM {_SELECTED_OPTIONS})"

ANSWERED_SCORES = f"""
SELECT node, count(*) FILTER (given < 6 AND given != 0) AS low_ranks, count(*) FILTER (given > 10) AS high_ranks,
    5 * (high_ranks - low_ranks) AS score
FROM {_OPTIONS} LEFT JOIN (
    SELECT node, coalesce(number, {_parse_number_sql("piece")}) AS given FROM {_CELL_TOKENS} WHERE sheet = 'all_ranks'
) USING (node) GROUP BY node"""

RANKS_GIVEN = f"""
SELECT respondent_id, cohort_id, sheet, node, given::INT AS rank_given
FROM (SELECT *, coalesce(number, {_parse_number_sql("piece", "[0-9]+")}) AS given FROM {_CELL_TOKENS})
WHERE given BETWEEN 1 AND 15 AND given = floor(given)"""

COHORT_NODES = f"""
SELECT *, {_min_max_scale_sql("PARTITION BY sheet, cohort_id")} AS scaled_weight
FROM (
    SELECT sheet, cohort_id, node, sum({_band_points_sql("if(sheet = 'ranks_1_5', 5, 15)")})::BIGINT AS weight,
        list_unique(flatten(list(nodes)))::BIGINT - 1 AS degree
    FROM {_SELECTED_OPTIONS} WHERE sheet IN ('ranks_1_5', 'ranks_11_15') GROUP BY ALL
)"""

COHORT_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {_COHORT_EDGES} WHERE weight >= 2),
reach AS (
    SELECT sheet, cohort_id, node, node AS reached FROM {_SELECTED_OPTIONS}
    UNION
    SELECT r.sheet, r.cohort_id, r.node, l.other
    FROM reach r JOIN links l
        ON l.sheet = r.sheet AND l.cohort_id IS NOT DISTINCT FROM r.cohort_id AND l.node = r.reached
)
SELECT sheet, cohort_id, node, min(reached) AS component, count(*) AS component_size FROM reach GROUP BY ALL"""

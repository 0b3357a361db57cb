"""DuckDB reference queries that independently define the expected inspection results."""

from tallyhouse.sources.schemas import INSPECTIONS, LIMIT_COLUMNS

_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_HIDDEN_POSITIONS = {
    1,
    3,
    *range(48, 53),
    *range(57, 60),
    *range(63, 72),
    *range(74, 77),
    *range(79, 88),
    *range(90, 93),
}


def _parse_field_sql(position: int, sql_type: str) -> str:
    text = f"trim(cells[{position}], ' ')"
    if sql_type == "string":
        return f"CASE WHEN {text} != '' THEN cells[{position}] END"
    value = f"TRY_CAST({text} AS {sql_type})"
    in_range = f"year({value}) > 0" if sql_type == "date" else f"isfinite({value})"
    return f"CASE WHEN regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}') AND {in_range} THEN {value} END"


_PARSED_FIELDS = ", ".join(
    f"{_parse_field_sql(position, sql_type)} AS {name}"
    for position, (name, sql_type) in enumerate(INSPECTIONS.items(), 1)
)
_FIRST_INVALID_CELL = " ".join(
    f"WHEN trim(cells[{position}], ' ') != '' AND {name} IS NULL THEN {position}"
    for position, name in enumerate(INSPECTIONS, 1)
)

_STAGED = f"""(
    SELECT *, CASE {_FIRST_INVALID_CELL} END AS field_no
    FROM (
        SELECT *, {_PARSED_FIELDS} FROM (SELECT DISTINCT sheet_id, row_no, cells FROM inspection_staging)
        WHERE row_no > 1 AND len([cell FOR cell IN cells[1:105] IF trim(cell, ' ') != '']) > 0
    )
)"""

_VALIDATED = f"""(
    SELECT *, CASE
        WHEN field_no IS NOT NULL THEN 'bad_cell'
        WHEN entry IS NULL THEN 'missing_entry'
        WHEN entry IN (SELECT entry FROM inspections) THEN 'entry_exists'
        WHEN row_number() OVER (PARTITION BY entry, field_no ORDER BY sheet_id, row_no) > 1 THEN 'entry_repeated'
    END AS reason
    FROM {_STAGED}
)"""

REJECTED_ROWS = f"SELECT sheet_id, row_no, reason, field_no FROM {_VALIDATED} WHERE reason IS NOT NULL"

APPENDED_RECORDS = f"""
SELECT * FROM inspections UNION ALL SELECT {", ".join(INSPECTIONS)} FROM {_VALIDATED} WHERE reason IS NULL"""

NEXT_ENTRY = "SELECT max(entry) + 1 AS next_entry FROM inspections HAVING count(*) > 0"

ASSIGNED_ENTRIES = f"""
WITH staged AS MATERIALIZED {_STAGED}
SELECT sheet_id, row_no, row_number() OVER (ORDER BY sheet_id, row_no) + coalesce(
    greatest((SELECT max(entry) FROM staged), (SELECT max(entry) FROM inspections)), 0
) AS entry
FROM staged WHERE coalesce(trim(cells[1], ' '), '') = ''"""

NUMBERED_RECORDS = f"""
SELECT entry, origin, sheet_id, row_no, project, overall_task, testing_completed, xlpe_tracking_min,
    list_sum([{", ".join(f"({name} IS NOT NULL)::INT" for name in INSPECTIONS)}])::INT AS filled_fields
FROM (
    SELECT *, 'stored' AS origin FROM inspections
    UNION ALL BY NAME SELECT *, 'staged' AS origin FROM {_VALIDATED} WHERE reason IS NULL
    UNION ALL BY NAME SELECT s.* REPLACE (given.entry AS entry), 'numbered' AS origin
    FROM {_STAGED} s JOIN ({ASSIGNED_ENTRIES}) given USING (sheet_id, row_no) WHERE field_no IS NULL
)"""


def _with_spec_limits_sql(records_sql: str) -> str:
    limits = ", ".join(
        f"coalesce(s.{name}, r.{name}) AS {name}" for name in LIMIT_COLUMNS
    )
    return f"""(
    SELECT *, nullif(xlpe_tracking_min, 'NaN') - nullif(xlpe_tracking_min_limit, 'NaN') AS margin,
        margin IS NOT NULL AND xlpe_tracking_min > xlpe_tracking_min_limit AS passed
    FROM (
        SELECT r.* REPLACE ({limits}), s.spec_no
        FROM {records_sql} r LEFT JOIN spec_limits s
            ON lower(r.cable_description) = lower(s.cable_description) AND lower(r.customer) = lower(s.customer)
        QUALIFY row_number() OVER (PARTITION BY entry ORDER BY spec_no) = 1
    )
)"""


EFFECTIVE_LIMITS = f"SELECT entry, spec_no, {', '.join(LIMIT_COLUMNS)} FROM {_with_spec_limits_sql('inspections')}"

THICKNESS_CHECKS = f"""
SELECT entry, xlpe_tracking_min, xlpe_tracking_min_limit AS min_limit, passed FROM {_with_spec_limits_sql("inspections")}"""

_DOUBLE_COLUMNS = ", ".join(
    name for name, sql_type in INSPECTIONS.items() if sql_type == "double"
)

LIMIT_VIOLATIONS = f"""
WITH numbers AS (
    FROM (UNPIVOT (SELECT entry, {_DOUBLE_COLUMNS} FROM {_with_spec_limits_sql("inspections")}) ON {_DOUBLE_COLUMNS}) WHERE NOT isnan(value)
)
SELECT entry, l.name AS limit_name, m.name AS field_name, m.value AS measured, l.value AS limit_value
FROM numbers l JOIN numbers m USING (entry)
WHERE suffix(l.name, '_limit') AND NOT suffix(m.name, '_limit') AND CASE
    WHEN contains(l.name, '_od_') THEN prefix(m.name, split_part(l.name, '_', 1) || '_od_')
    WHEN contains(l.name, '_elongation_') THEN m.name = split_part(l.name, '_', 1) || '_elongation_average'
    ELSE m.name || '_limit' = replace(l.name, 'covering', 'xlpe_tracking')
END AND if(suffix(l.name, '_min_limit'), m.value <= l.value, m.value > l.value)"""

UNMATCHED_SPEC_KEYS = f"""
SELECT cable_description, customer, count(*) AS records, min(entry) AS first_entry
FROM {_with_spec_limits_sql("inspections")} WHERE spec_no IS NULL GROUP BY ALL"""

CONFORMANCE_SUMMARY = f"""
SELECT manufacturer, date_trunc('month', testing_completed)::DATE AS test_month, count(*) AS records,
    count(margin) AS checked, count(*) FILTER (passed) AS passed,
    avg(passed::INT) FILTER (margin IS NOT NULL) * 100 AS pass_percentage, min(margin) AS worst_margin
FROM {_with_spec_limits_sql("inspections")} GROUP BY ALL"""


def _routed_orders_sql(records_sql: str, aggregates_sql: str) -> str:
    return f"""(
    SELECT project, overall_task, concat(project, '-', overall_task) AS order_key,
        CASE WHEN coalesce(overall_task, '') = '' THEN 'missing_task'
            WHEN destination IS NULL THEN 'unknown_project' ELSE 'ok' END AS status,
        CASE WHEN overall_task != '' THEN destination END AS destination, {aggregates_sql}
    FROM {records_sql} LEFT JOIN report_routes USING (project) GROUP BY ALL
)"""


ORDER_ROUTES = (
    f"SELECT * FROM {_routed_orders_sql('inspections', 'count(*) AS records')}"
)

DELIVERED_ORDERS = f"""
SELECT *, if(status = 'ok', records, 0) AS report_rows
FROM {_routed_orders_sql(_with_spec_limits_sql(f"({APPENDED_RECORDS})"), "count(*) AS records, count(*) FILTER (passed) AS passed")}"""

BACKFILLED_ORDERS = f"""
SELECT project, overall_task, destination, if(early > 0, 1, 2) AS written_in_run, records,
    if(early > 0, early, records) AS report_rows
FROM {_routed_orders_sql("inspections", "count(*) AS records, count(*) FILTER (testing_completed < '2023-07-01') AS early")}
WHERE status = 'ok'"""

REPORT_ROWS = f"""
SELECT destination, {", ".join(name for position, name in enumerate(INSPECTIONS, 1) if position not in _HIDDEN_POSITIONS)}
FROM inspections JOIN report_routes USING (project) WHERE overall_task != ''"""

PROJECT_NAMES = "SELECT DISTINCT project FROM inspections"

PROJECT_TASKS = "SELECT DISTINCT overall_task FROM inspections WHERE lower(rtrim(project, ' ')) = 'q41-100'"

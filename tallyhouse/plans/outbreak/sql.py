"""Independent DuckDB SQL reference queries that define the expected outbreak reports."""


def _parse_count_sql(col_name: str) -> str:
    return f"""CASE WHEN trim({col_name}, ' ') = '' THEN 0
        WHEN regexp_full_match(trim({col_name}, ' '), '[+-]?[0-9]{{1,15}}')
        THEN CAST(trim({col_name}, ' ') AS BIGINT) END"""


_NAN_AS_NULL = """
    nullif(population, 'NaN') AS population,
    nullif(total_cases, 'NaN') AS total_cases,
    nullif(new_cases, 'NaN') AS new_cases"""

_PANEL = f"""(
    SELECT * REPLACE (
        {_NAN_AS_NULL}, {_parse_count_sql("total_deaths")} AS total_deaths, {_parse_count_sql("new_deaths")} AS new_deaths
    ) FROM daily_cases
)"""

CASE_PANEL_EXTRACT = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM daily_cases ORDER BY location, date"""

CASE_FATALITY_RATE = f"""
SELECT location, date, total_cases, total_deaths, total_deaths / nullif(total_cases, 0) * 100 AS percentage
FROM {_PANEL} WHERE contains(lower(location), 'united states') ORDER BY location, date"""

INFECTION_RATE = f"""
SELECT location, date, population, total_cases, total_cases / nullif(population, 0) * 100 AS percentage
FROM {_PANEL} WHERE contains(lower(location), 'united states') ORDER BY location, date"""


def _snapshot_sql(metric_col: str) -> str:
    return f"""
SELECT location, population, {metric_col}, {metric_col} / nullif(population, 0) * 100 AS percentage
FROM {_PANEL} WHERE date = TIMESTAMP '2024-06-30' ORDER BY percentage DESC NULLS LAST"""


INFECTION_SNAPSHOT = _snapshot_sql("total_cases")

DEATH_SNAPSHOT = _snapshot_sql("total_deaths")

PEAK_INFECTION_RATE = f"""
SELECT location, population, max(total_cases) AS total_cases,
    max(total_cases / nullif(population, 0) * 100) AS percentage
FROM {_PANEL} GROUP BY ALL ORDER BY percentage DESC NULLS LAST"""

CONTINENT_PEAK_DEATHS = f"""
SELECT continent, max(total_deaths) AS peak_deaths
FROM {_PANEL} WHERE continent IS NOT NULL GROUP BY ALL ORDER BY peak_deaths DESC NULLS LAST"""

GLOBAL_TOTALS = f"""
SELECT sum(new_cases) AS total_cases, sum(new_deaths)::BIGINT AS total_deaths
FROM {_PANEL} WHERE continent IS NOT NULL"""

DAILY_GLOBAL_TOTALS = f"""
SELECT date, sum(new_cases) AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
    sum(new_deaths) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM {_PANEL} WHERE continent IS NOT NULL GROUP BY date ORDER BY date"""

CONTINENT_DAILY_TOTALS = f"""
SELECT continent, date::DATE AS report_day, count(*) AS reports,
    sum(new_cases) AS cases, sum(new_deaths)::BIGINT AS deaths
FROM {_PANEL} WHERE continent IS NOT NULL GROUP BY ALL"""

_CASES_WITH_DOSES = f"""(
    SELECT continent, location, date, population, new_vaccinations, {_parse_count_sql("new_vaccinations")} AS doses,
        sum({_parse_count_sql("new_vaccinations")}) OVER (PARTITION BY location ORDER BY date) AS running
    FROM daily_cases JOIN daily_vaccinations USING (location, date)
    WHERE continent IS NOT NULL
)"""

VACCINATION_COVERAGE = f"""
SELECT continent, location, date, nullif(population, 'NaN') AS population, doses AS new_vaccinations,
    running::BIGINT AS running_vaccinations,
    running / nullif(nullif(population, 'NaN'), 0) * 100 AS percentage
FROM {_CASES_WITH_DOSES}"""

RUNNING_VACCINATIONS = f"""
SELECT continent, location, date, population, new_vaccinations, running::BIGINT AS running_vaccinations
FROM {_CASES_WITH_DOSES}"""

TYPED_RUNNING_VACCINATIONS = f"""
SELECT continent, location, date, round(nullif(population, 'NaN'))::DECIMAL(18, 0) AS population,
    doses::DECIMAL(18, 0) AS new_vaccinations, running::DECIMAL(18, 0) AS running_vaccinations
FROM {_CASES_WITH_DOSES}
WHERE length(continent) <= 255 AND length(location) <= 255
    AND coalesce(abs(nullif(population, 'NaN')) < 1e18, true)
    AND coalesce(abs(running) < 1000000000000000000, true)"""

CURRENT_CASE_PANEL = f"""
SELECT * FROM (SELECT * REPLACE ({_NAN_AS_NULL}) FROM daily_cases)
QUALIFY row_number() OVER (
    PARTITION BY location, date
    ORDER BY loaded_at DESC, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
        population DESC NULLS LAST, total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST,
        continent DESC NULLS LAST
) = 1"""

PANEL_IMPORT_CHECK = f"""
WITH c AS (
    SELECT location, date, count(*) AS n,
        count(total_deaths) - count({_parse_count_sql("total_deaths")})
            + count(new_deaths) - count({_parse_count_sql("new_deaths")}) AS bad
    FROM daily_cases GROUP BY ALL
), v AS (
    SELECT location, date, count(*) AS n, count(new_vaccinations) - count({_parse_count_sql("new_vaccinations")}) AS bad
    FROM daily_vaccinations GROUP BY ALL
)
SELECT location, coalesce(sum(c.n), 0)::BIGINT AS case_rows, coalesce(sum(v.n), 0)::BIGINT AS vaccination_rows,
    count(*) FILTER (c.n > 1 OR v.n > 1) AS repeated_dates,
    count(*) FILTER (v.n IS NULL) AS case_only_dates,
    count(*) FILTER (c.n IS NULL) AS vaccination_only_dates,
    (coalesce(sum(c.bad), 0) + coalesce(sum(v.bad), 0))::BIGINT AS bad_counts
FROM c FULL JOIN v USING (location, date) GROUP BY location"""

REPORT_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({query})"
    for report, query in {
        "case_panel_extract": CASE_PANEL_EXTRACT,
        "case_fatality_rate": CASE_FATALITY_RATE,
        "infection_rate": INFECTION_RATE,
        "infection_snapshot": INFECTION_SNAPSHOT,
        "death_snapshot": DEATH_SNAPSHOT,
        "peak_infection_rate": PEAK_INFECTION_RATE,
        "continent_peak_deaths": CONTINENT_PEAK_DEATHS,
        "global_totals": GLOBAL_TOTALS,
        "vaccination_coverage": VACCINATION_COVERAGE,
    }.items()
)

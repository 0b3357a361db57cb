"""DuckDB reference queries that independently define the expected film results."""

from itertools import combinations, product

from tallyhouse.sources.schemas import MOVIES

_NUMERIC_COLUMNS = [name for name, sql_type in MOVIES.items() if sql_type != "string"]
_PREPARED_COLUMNS = [*MOVIES, "yearcorrect"]


def _finite_or_null_sql(name: str) -> str:
    if MOVIES[name] == "string":
        return f"nullif({name}, '') AS {name}"
    return f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"


def _label_encode_sql(name: str) -> str:
    return f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1) AS {name}"


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


TYPED_FILMS = f"SELECT {', '.join(map(_finite_or_null_sql, MOVIES))} FROM movies"

_FILMS = f"""(
    SELECT * REPLACE (TRY_CAST(trunc(budget) AS BIGINT) AS budget, TRY_CAST(trunc(gross) AS BIGINT) AS gross),
        left(released, 4) AS yearcorrect
    FROM ({TYPED_FILMS})
)"""

_FILMS_WITH_FINANCIALS = (
    f"(SELECT * FROM {_FILMS} WHERE budget IS NOT NULL AND gross IS NOT NULL)"
)

PREPARED_FILMS = f"SELECT DISTINCT * FROM {_FILMS} ORDER BY gross DESC NULLS LAST"

TOP_GROSSING = f"""
SELECT (row_number() OVER (
    ORDER BY gross DESC NULLS LAST, title NULLS LAST, released NULLS LAST, company NULLS LAST, budget NULLS LAST
))::INT AS place, *
FROM (SELECT DISTINCT title, released, company, budget, gross FROM {_FILMS})
QUALIFY place <= 5"""

COLUMN_PROFILE = f"WITH films AS ({TYPED_FILMS})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, '{sql_type}' AS data_type,
    count(*) FILTER ({name} IS NULL) AS missing_rows, avg(({name} IS NULL)::INT) AS missing_fraction FROM films"""
    for name, sql_type in MOVIES.items()
)

ENCODED_FILMS = f"""
SELECT {", ".join(name if name in _NUMERIC_COLUMNS else _label_encode_sql(name) for name in _PREPARED_COLUMNS)} FROM {_FILMS}"""

CORRELATION_PAIRS = (
    f"WITH coded AS MATERIALIZED ({ENCODED_FILMS})\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, {_pearson_sql(a, b)} AS r
        FROM coded WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in product(_PREPARED_COLUMNS, repeat=2)
    )
    + "\nORDER BY r NULLS LAST"
)

STRONG_PAIRS = f"SELECT feature_a, feature_b, r FROM ({CORRELATION_PAIRS}) WHERE r > 0.5 ORDER BY r"


def _correlation_matrix_sql(columns: list[str]) -> str:
    pivot_exprs = ", ".join(
        f"max(r) FILTER (feature_b = '{name}') AS {name}" for name in columns
    )
    return f"""
SELECT feature_a AS feature, {pivot_exprs} FROM ({CORRELATION_PAIRS}) WHERE feature_a IN {columns} GROUP BY feature_a"""


NUMERIC_CORRELATION_MATRIX = _correlation_matrix_sql(_NUMERIC_COLUMNS)

MIXED_CORRELATION_MATRIX = _correlation_matrix_sql(_PREPARED_COLUMNS)

SPEARMAN_CORRELATIONS = f"WITH films AS MATERIALIZED {_FILMS}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, {_pearson_sql("x", "y")} AS rho
    FROM (
        SELECT rank() OVER (ORDER BY {a}) + count(*) OVER (ORDER BY {a}) AS x,
            rank() OVER (ORDER BY {b}) + count(*) OVER (ORDER BY {b}) AS y
        FROM films WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    )"""
    for a, b in combinations(_NUMERIC_COLUMNS, 2)
)

BUDGET_GROSS_TAU = f"""
WITH money AS MATERIALIZED {_FILMS_WITH_FINANCIALS}
SELECT (SELECT count(*) FROM money) AS n,
    count(*) FILTER (a.gross < b.gross) AS concordant, count(*) FILTER (a.gross > b.gross) AS discordant,
    (concordant - discordant) / nullif(sqrt(count(*)) * sqrt((
        SELECT sum(below) FROM (SELECT rank() OVER (ORDER BY gross) - 1 AS below FROM money)
    )), 0) AS tau
FROM money a JOIN money b ON a.budget < b.budget"""

_REGRESSION_AGGREGATES = f"""count(*) AS n,
    CASE WHEN min(budget) < max(budget) THEN regr_slope(gross, budget) END AS slope,
    CASE WHEN min(budget) < max(budget) THEN regr_intercept(gross, budget) END AS intercept,
    pow({_pearson_sql("budget", "gross")}, 2) AS r2"""

BUDGET_GROSS_REGRESSION = (
    f"SELECT {_REGRESSION_AGGREGATES} FROM {_FILMS_WITH_FINANCIALS}"
)

COMPANY_REGRESSIONS = f"SELECT company, {_REGRESSION_AGGREGATES} FROM {_FILMS_WITH_FINANCIALS} GROUP BY company"

BUDGET_GROSS_BINS = f"""
SELECT floor(budget / 10000000)::BIGINT AS budget_bin, floor(gross / 50000000)::BIGINT AS gross_bin,
    count(*) AS films
FROM {_FILMS_WITH_FINANCIALS} GROUP BY ALL"""

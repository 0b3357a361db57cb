import math

import pytest
from pyspark.sql.functions import array, expr, lit

from tallyhouse.functions import numbers, parsing, text
from tallyhouse.sources.inputs import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over the ``value`` column maps each input to its expected output."""

    def assert_evaluates_to(expression, sql_type, expected):
        input_df = create_literal_df(
            spark, [(value,) for value in expected], {"value": sql_type}
        )
        assert [row[0] for row in input_df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_evaluates_to


def test_parse_count(check):
    valid_cases = {"": 0, "  ": 0, " 12 ": 12, "-4": -4, "+3": 3, "9" * 15: 10**15 - 1}
    invalid_cases = dict.fromkeys(
        [None, "n/a", "12.0", "1,204", "5\n", "\t5", "٣", "1" * 16, "-"]
    )
    check(parsing.parse_count("value"), "string", valid_cases | invalid_cases)


def test_try_parse_cell_sql(check):
    def parse_cell(sql_type):
        return expr(parsing.try_parse_cell_sql("value", sql_type)).cast("string")

    check(
        parse_cell("double"),
        "string",
        {" 5. ": "5.0", "-.5e1": "-5.0", "1e999": None, "NaN": None, "1d": None},
    )
    check(parse_cell("bigint"), "string", {"+007": "7", "7.0": None, str(2**63): None})
    check(
        parse_cell("date"),
        "string",
        {" 2024-02-29": "2024-02-29", "2023-02-29": None, "2024-2-9": None},
    )


def test_percent_of(check):
    check(numbers.percent_of(lit(1), "value"), "bigint", {4: 25.0, 0: None, None: None})


def test_truncate_to_long(check):
    expected = {
        2.7: 2,
        -2.7: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.nan: None,
        -math.inf: None,
    }
    check(numbers.truncate_to_long("value"), "double", expected)


def test_round_to_step_count_and_floor_divide(check):
    check(
        numbers.round_to_step_count("value", 10),
        "int",
        {4: 0, 5: 1, -5: 0, -6: -1, None: None},
    )
    check(
        numbers.floor_divide("value", 10),
        "bigint",
        {9: 0, 10: 1, -1: -1, -10: -1, -(2**63): -(2**63) // 10},
    )


def test_split_first(check):
    expected = {
        "1 A ST, X, Y": ["1 A ST", " X, Y"],
        "1 A ST": ["1 A ST", None],
        ",": ["", ""],
        None: [None, None],
    }
    check(array(*text.split_first("value")), "string", expected)


def test_split_from_right(check):
    expected = {
        "1 A ST, X, TN": ["1 A ST", " X", " TN"],
        "X, TN": [None, "X", " TN"],
        "1 N. A ST, X, TN": [" A ST", " X", " TN"],
        "1 N. A ST., X, TN": [None, None, None],
        "a,, ": ["a", None, " "],
    }
    check(array(*text.split_from_right("value", 3, 4)), "string", expected)


def test_recode(check):
    expected = {"Y": "Yes", "n  ": "No", " Y": " Y", "maybe": "maybe", None: None}
    check(text.recode("value", {"Y": "Yes", "N": "No"}), "string", expected)

"""Small, skewed input tables of edge-case values, in which one hot key holds at least a third of the rows.

All data here, including the malformed text, is synthetic.
"""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from tallyhouse.sources.schemas import (
    COST_SCENARIOS,
    INSPECTIONS,
    LIMIT_COLUMNS,
    SURVEY_ANSWERS,
)
from tests.support import append_input_rows

NAN, INF = math.nan, math.inf
RAW_COUNTS = [
    None,
    "",
    "  ",
    "0",
    "7",
    " 12 ",
    "+3",
    "-4",
    "9",
    "10",
    "n/a",
    "12.0",
    "1,204",
    "5\n",
    "\t5",
    "٣",
    "1" * 16,
]
LOCATIONS = ["United States"] * 5 + [
    "united states ",
    "UNITED STATES Isles",
    "United  States",
    "Åland",
    "",
    "L" * 256,
]
PROJECT_NAMES = ["Q41-100"] * 4 + [
    "q41-100 ",
    " Q41-100",
    "Q41",
    "Q41-1%",
    "P/2",
    "",
    None,
]
TASKS = ["T1"] * 4 + [
    "t1",
    "100-T1",
    "a/b",
    "a_b",
    "..",
    " ",
    "é=%2F",
    "x" * 300,
    "",
    None,
]
CABLES = ["Câble 17kV"] * 3 + [
    "CÂBLE 17KV",
    "Câble 17 kV",
    "Câble 17kV ",
    "other",
    None,
]
START_TIME = datetime(2024, 6, 3, 23, 58, tzinfo=UTC)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate a tenth of the rows, and repeat one row many times to create skew."""
    return (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )


def _random_panel_key(rng: Random) -> dict:
    day = datetime(2024, 6, 30) - timedelta(
        days=rng.choice([0, 0, 0, *range(0, 100, 4)])
    )
    return {
        "location": rng.choice(LOCATIONS),
        "date": day + timedelta(hours=rng.choice([0, 0, 0, 0, 23])),
        "loaded_at": day + timedelta(days=rng.choice([1, 1, 1, 40])),
    }


def daily_cases(rng: Random) -> list[dict]:
    return [
        {
            **_random_panel_key(rng),
            "continent": rng.choice(["North", "North", "north", "", None]),
            "population": rng.choice([1000.0, 1000.0, 2.5, -2.5, 0.0, 2e18, NAN, None]),
            "total_cases": rng.choice([0.0, 5.0, 80.0, -1.0, NAN, None]),
            "new_cases": rng.choice([0.0, 1.5, 30.0, -2.0, NAN, None]),
            "total_deaths": rng.choice(RAW_COUNTS),
            "new_deaths": rng.choice(RAW_COUNTS),
        }
        for _ in range(500)
    ]


def daily_vaccinations(rng: Random) -> list[dict]:
    rows = [
        {**_random_panel_key(rng), "new_vaccinations": rng.choice(RAW_COUNTS)}
        for _ in range(500)
    ]
    return rows + [
        {**_random_panel_key(rng), "location": "Doses only", "new_vaccinations": "1"}
    ]


def property_sales(rng: Random) -> list[dict]:
    addresses = [
        None,
        None,
        None,
        "",
        ",",
        "1 A ST, X",
        "1 a st, X",
        "2 B ST",
        "3 C, D, É",
        " , ",
    ]
    owner_addresses = [
        None,
        "",
        "X",
        "X, VX",
        "1 A ST, X, VX",
        "1 N. A ST, X, VX",
        "1 N. A ST., X, VX",
        ",, ",
        "a,,b,",
    ]

    def make_sale() -> dict:
        return {
            "parcel_id": rng.choice(
                [
                    "big",
                    "big",
                    None,
                    "BIG",
                    "big ",
                    "",
                    *(f"p{rng.randrange(60)}" for _ in "abc"),
                ]
            ),
            "property_address": rng.choice(addresses),
            "sale_date": rng.choice(
                [
                    None,
                    datetime(2022, 5, 1),
                    datetime(2022, 5, 1, 23, 59),
                    datetime(2022, 5, 2),
                ]
            ),
            "sale_price": rng.choice([None, 0.0, -0.0, NAN, 1e5]),
            "legal_reference": rng.choice([None, "D1"]),
        }

    duplicate_sale = {**make_sale(), "parcel_id": "again"}
    return [
        {
            "unique_id": unique_id,
            **(duplicate_sale if rng.random() < 1 / 3 else make_sale()),
            "owner_address": rng.choice(owner_addresses),
            "sold_as_vacant": rng.choice(
                [None, "", "Y", "y ", " Y", "N", "n", "Yes", "no", "maybe", "Y\t"]
            ),
            "loaded_on": rng.choice(
                [
                    date(2022, 12, 31),
                    date(2023, 1, 1),
                    date(2023, 12, 31),
                    date(2024, 1, 1),
                ]
            ),
        }
        for unique_id in rng.sample(range(-100, 5000), 600)
    ]


def movies(rng: Random) -> list[dict]:
    texts = [
        None,
        "",
        " ",
        "NA",
        "null",
        'say "hi", ok',
        "back\\",
        '\\"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
    ]
    texts += [" pad ", "Ａ", "🎬", "title", "\ufeffmark", "tab\t", "\n", "nul\0", "\0"]
    rows = []
    for index in range(260):
        budget = rng.choice([1e7, 2e7, rng.uniform(1e6, 9e7), rng.uniform(1e6, 9e7)])
        rows.append(
            {
                "title": rng.choice([*texts, *[f"Film {index}"] * 30]),
                "rating": rng.choice([None, "", "All", "all", "16+"]),
                "genre": "Drama",
                "year": rng.choice([None, *range(2010, 2024)]),
                "released": rng.choice(
                    [
                        None,
                        "",
                        "96",
                        "1996",
                        "1996-11",
                        "June 3, 1996",
                        "🎬🎬🎬🎬🎬",
                        " 2001",
                    ]
                ),
                "score": rng.choice([None, NAN, INF, 0.1 + 0.2, 5.5, 7.0, 9.9]),
                "votes": rng.choice(
                    [None, 0, *(rng.randrange(1, 10**6) for _ in range(8))]
                ),
                "budget": rng.choice(
                    [
                        None,
                        NAN,
                        -INF,
                        -0.5,
                        0.9,
                        -1e7,
                        -1e7 - 1,
                        2.0**63,
                        *[budget] * 20,
                    ]
                ),
                "gross": rng.choice(
                    [
                        None,
                        NAN,
                        1e19,
                        0.0,
                        -7.9,
                        5e7,
                        5e9,
                        *[budget * rng.uniform(0.5, 4)] * 20,
                    ]
                ),
                "company": rng.choice([*texts, *["Big"] * 20]),
                "runtime": rng.choice([None, 100.1]),
            }
        )
    return [*_add_duplicates(rng, rows), {}]


def survey_answers(rng: Random) -> list[dict]:
    texts = [
        "",
        " ",
        "0",
        " 0 ",
        "00",
        "1",
        " 5",
        "+3",
        "3.0",
        "12",
        "15",
        "16",
        "n/a",
        "7,",
        "x,7",
        "3,12",
        "0,12",
    ]
    texts += [" 11 , 12", "1,1", "-2,+11,3", ",", "9" * 25, "4\n", "2,\n13", '"3"']
    numbers = [
        0.0,
        -0.0,
        NAN,
        INF,
        -1.0,
        2.5,
        5.5,
        10.5,
        99.0,
        *map(float, range(1, 16)),
    ]
    option_columns = [
        name for name in SURVEY_ANSWERS if name.startswith("opt_") and name != "opt_20"
    ]

    def make_answer(sheet: str, cohort_id: int | None, num_choices: int) -> dict:
        return {
            "respondent_id": rng.randrange(200),
            "cohort_id": cohort_id,
            "sheet": sheet,
            **{
                name: rng.choice(texts if SURVEY_ANSWERS[name] == "string" else numbers)
                for name in rng.sample(
                    option_columns + option_columns[:10] * 2, num_choices
                )
            },
            "submitted_at": START_TIME + timedelta(minutes=rng.randrange(5000)),
        }

    sheets = ["ranks_1_5", "ranks_11_15", "all_ranks", "all_ranks", "ALL_RANKS"]
    rows = [
        make_answer(
            rng.choice(sheets),
            rng.choice([1, 1, None, rng.randrange(2, 12)]),
            rng.choice([0, 1, 2, 3, 5, 9]),
        )
        for _ in range(300)
    ]
    return [*_add_duplicates(rng, rows), make_answer("unanswered", 1, 0)]


def inspections(rng: Random) -> list[dict]:
    completion_dates = [
        None,
        date(2023, 6, 30),
        date(2023, 7, 1),
        date(2023, 9, 30),
        date(2023, 10, 1),
    ]
    return [
        {
            "entry": entry,
            "project": rng.choice(PROJECT_NAMES),
            "overall_task": rng.choice(TASKS),
            "verdict": rng.choice([None, "Pass", " pass ", "UMS", "dnms", "pending"]),
            "testing_completed": rng.choice(completion_dates),
            "customer": rng.choice(["Énergie", "Énergie", "éNERGIE", "Other", None]),
            "manufacturer": rng.choice(["M", "m", None]),
            "cable_description": rng.choice(CABLES),
            "xlpe_tracking_min": rng.choice([None, NAN, 134.0, 135.0, 136.0]),
            "density": rng.choice([None, INF, 0.9]),
            **{name: rng.choice([None, None, NAN, 134.0]) for name in LIMIT_COLUMNS},
            "comments": rng.choice(
                [None, "", 'two\nlines, "quoted"\r\n', "ends with \\", "long " * 2000]
            ),
        }
        for entry in range(0, 600, 2)
    ]


def inspection_staging(rng: Random) -> list[dict]:
    valid_values = {
        "bigint": ["7", " +7 ", "-0", "007", "9223372036854775807"],
        "double": ["1", " 1.5 ", "-.5", "5.", "+1e3", "1E-400"],
        "date": ["2024-02-29", " 2023-01-01 ", "0001-01-01", "1582-10-10"],
        "string": ["text", " padded ", "\t", "NaN"],
    }
    invalid_values = {
        "bigint": ["7.0", "1e3", "9223372036854775808", "٣", "7\n", "7L"],
        "double": [
            "n/a",
            "12,5",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            ".",
            "1_0",
            "\t1",
        ],
        "date": ["2023-02-29", "5/17/24", "2024-1-5", "2024-01-05 00:00", "0000-01-01"],
    }
    column_types = list(INSPECTIONS.values())
    rows = []
    for sheet_id, num_rows in ((3, 150), (-1, 20), (20, 40), (21, 1)):
        for row_no in range(1, num_rows + 1):
            cells = [
                rng.choice([None, "", "  ", *valid_values[sql_type]])
                for sql_type in column_types
            ]
            cells[0] = rng.choice(
                [
                    None,
                    "",
                    " ",
                    "1001",
                    " 1001",
                    "+1001",
                    "4",
                    *[str(rng.randrange(900))] * 4,
                ]
            )
            cells[1], cells[3] = rng.choice(PROJECT_NAMES), rng.choice(TASKS)
            for position in rng.sample(
                [0, 9, 14, 16, 17, 19, 99], rng.choice([0, 0, 0, 1, 2])
            ):
                cells[position] = rng.choice(invalid_values[column_types[position]])
            cells = rng.choice(
                [
                    [],
                    [None, " "],
                    [""] * 105 + ["extra"],
                    cells[:12],
                    [*cells, "x"],
                    *[cells] * 15,
                ]
            )
            rows.append(
                {
                    "sheet_id": sheet_id,
                    "row_no": row_no,
                    "saved_at": START_TIME,
                    "cells": cells,
                }
            )
    return _add_duplicates(rng, rows)


def spec_limits(rng: Random) -> list[dict]:
    keys = [
        (9, "Câble 17kV", "Énergie"),
        (2, "CÂBLE 17KV", "ÉNERGIE"),
        (5, "Câble 17 kV", "Énergie"),
    ]
    keys.append((7, "other", "Other"))
    return [
        {
            "spec_no": spec_no,
            "cable_description": cable,
            "customer": customer,
            **{name: rng.choice([None, float(spec_no)]) for name in LIMIT_COLUMNS},
            "xlpe_tracking_min_limit": {2: 135.0, 9: 1.0, 7: NAN}.get(spec_no),
        }
        for spec_no, cable, customer in keys
    ]


def report_routes(rng: Random) -> list[dict]:
    routes = {
        "Q41-100": "reports/Q41 100%/é",
        "Q41": "reports/Q41 100%/é",
        "P/2": "../_up/a:b",
        "": "",
    }
    return [
        {"project": project, "destination": destination}
        for project, destination in routes.items()
    ]


def cost_scenarios(rng: Random) -> list[dict]:
    rows = []
    for scenario_id in range(150):
        row = {
            "scenario_id": scenario_id,
            "budget_id": rng.choice([1, 1, 2, None]),
            "cost_ratio": 0.25,
            "reject_rate": rng.choice([0.45, 0.9]),
            "accept_rate": 0.55,
            "pot_candidates": rng.choice([0.0, 1e5, 1e5, 1e5, -3.0]),
            "mean_length": 350.0,
            "replacement_cost": 30.0,
            "discount_rate": rng.choice([0.0, 0.02, 0.02, 3.0, -0.001, -1.0]),
            "outage": rng.choice([0.0, -5e7, 2e8]),
            "reliability": rng.choice([0.0, 1e6]),
            "replacement_rate": rng.choice(
                [[], [1.0], [0.0, 0.5, 0.5], [0.9, -0.1, 0.9], [9.0]]
            ),
            "failure_rate": rng.choice(
                [[], [0.04] * 30, [0.0] * 199 + [5.0], [0.5, 0.5]]
            ),
        }
        if rng.random() < 0.25:
            column = rng.choice(list(COST_SCENARIOS)[2:])
            invalid_value = rng.choice([None, NAN, INF])
            row[column] = (
                rng.choice([None, [0.1, invalid_value]])
                if isinstance(row[column], list)
                else invalid_value
            )
        rows.append(row)
    return rows


def sensor_readings(rng: Random) -> list[dict]:
    rows = []
    for device_id, num_rows in ((1, 500), (2, 120), (-3, 60), (5000, 15), (6, 1)):
        seq, ts = rng.choice([-50, 0, 2**40]), START_TIME
        for _ in range(num_rows):
            seq += rng.choice([1, 1, 2, 10**6])
            ts += timedelta(
                seconds=rng.choice(
                    [0, -4, 10, 10.000001, *[1, 3, 3] * 6, 600, 600.000001, 4000]
                )
            )
            echo_seconds = rng.choice(
                [0.0, 0.0003, 0.0005, 0.0006, 24 / 34300, 0.001, 0.002, -0.001]
            )
            rows.append(
                {
                    "device_id": device_id,
                    "seq": seq,
                    "ts": ts,
                    "received_at": ts.replace(second=0)
                    + timedelta(minutes=rng.choice([*[1] * 12, -5, 3, 2000])),
                    "metric": rng.choice(
                        [
                            *["distance"] * 12,
                            "sonar",
                            *["battery"] * 3,
                            "DISTANCE",
                            "heat",
                            None,
                        ]
                    ),
                    "echo_start": rng.choice([*[0.0] * 20, None, NAN]),
                    "echo_stop": rng.choice([*[echo_seconds] * 20, None, INF]),
                    "value": rng.choice(
                        [
                            None,
                            NAN,
                            -INF,
                            0.0,
                            -0.0,
                            -1.0,
                            95.9,
                            96.0,
                            139.0,
                            140.0,
                            500.0,
                        ]
                    ),
                }
            )
    return _add_duplicates(rng, rows)


def light_readings(rng: Random) -> list[dict]:
    rows = []
    for device_id, num_rows, sweep_weight in (
        (1, 700, 2),
        (2, 150, 2),
        (4000, 30, 0),
        (5, 3, 50),
    ):
        for seq in range(num_rows):
            phase = rng.choice(
                [*["track"] * 8, *["sweep"] * sweep_weight, "Track", None]
            )
            levels = (
                [0, 1, 5]
                if phase == "sweep"
                else [0, 199, 200, 290, 295, 296, 300, 300]
            )
            alt = rng.choice([None, -3, -2, 0, 1, 3, 89, 90, 93])
            az = rng.choice([None, -6, -5, 1, 119, 120, 125])
            rows.append(
                {
                    "device_id": device_id,
                    "seq": seq * 3 - 100,
                    "ts": START_TIME + timedelta(seconds=rng.randrange(9000)),
                    "phase": phase,
                    **(
                        {"alt": 2, "az": 0}
                        if rng.random() < 0.4
                        else {"alt": alt, "az": az}
                    ),
                    **{
                        channel: None if rng.random() < 0.02 else rng.choice(levels)
                        for channel in (
                            "north",
                            "sw",
                            "ne",
                            "se",
                            "nw",
                            "south",
                            "head",
                        )
                    },
                }
            )
    return _add_duplicates(rng, rows)


TABLE_GENERATORS = [
    daily_cases,
    daily_vaccinations,
    property_sales,
    movies,
    survey_answers,
    inspections,
    inspection_staging,
    spec_limits,
    report_routes,
    cost_scenarios,
    sensor_readings,
    light_readings,
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write every input table, with its rows in random order and split across two files."""
    for generate_rows in TABLE_GENERATORS:
        rng = Random(f"{generate_rows.__name__} {seed}")
        rows = generate_rows(rng)
        rng.shuffle(rows)
        append_input_rows(data_dir, generate_rows.__name__, rows[::2])
        append_input_rows(data_dir, generate_rows.__name__, rows[1::2])
    return str(data_dir)

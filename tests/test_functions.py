"""Tests that validate column expressions against hand-computed values and exact arithmetic."""

import random
from collections.abc import Iterable
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, col, length

from ballotgrid.functions.json import parse_json_strict, parse_json_map
from ballotgrid.functions.keys import municipality_code, normalize_code, site_key
from ballotgrid.functions.numbers import (
    clean_count,
    round_share,
    scale_half_even,
    deterministic_sum,
    vote_weight,
    votes_from_weight,
    whole_number,
)
from ballotgrid.functions.text import (
    last_word,
    normalize_name,
    slug,
    storage_name,
    strip_space,
)
from ballotgrid.functions.times import date_text, parse_time, stamp_text, time_text
from ballotgrid.sources.delimited import split_cells
from tests.builders import csv_line
from tests.support import rounded_share


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each row. Input columns are named `a`, `b` and `c`."""

    def evaluate_expression(
        expression: Column, rows: Iterable, schema: str = "a string"
    ) -> list:
        input_rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            spark.createDataFrame(input_rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            normalize_name,
            {
                " unión \t cívica ": "UNION CIVICA",
                "Unión": "UNION",
                "Ñu": "NU",
                None: None,
            },
        ),
        (
            slug,
            {"Gobernador(a)": "gobernador-a", " La  Zumbría": "la-zumbria", "¿?": ""},
        ),
        (normalize_code, {"080102": "80102", "100": "100", "000": None, "": None}),
        (last_word, {"Elección  2015 \t": "2015", "2021": "2021"}),
        (storage_name, {"Concejo  Único": "concejo__único"}),
        (strip_space, {"\t a b \r": "a b", "  ": ""}),
        (whole_number, {"12": 12, "12.0": 12, "-03": -3, "9" * 18: 10**18 - 1}),
        (
            whole_number,
            dict.fromkeys(
                ["", "s/d", " 1", "1\n", "+1", "1.00", "1.5", "1e2", "9" * 19, "١"]
            ),
        ),
        (
            clean_count,
            {
                "2.5": 3,
                "7": 7,
                "0.4": 0,
                "1.0E3": 1000,
                "-0.1": None,
                "abc": None,
                "NaN": None,
            },
        ),
        (parse_time, {" 2025-03-09T02:30:00.9Z": datetime(2025, 3, 9, 2, 30)}),
        (
            parse_time,
            dict.fromkeys(
                [
                    "2025-02-30 10:00:00",
                    "2025-03-09 24:00:00",
                    "2025-03-09 10:00",
                    "ayer",
                ]
            ),
        ),
    ],
)
def test_string_parsing_and_normalization(evaluate, function, cases):
    assert evaluate(function("a"), cases) == list(cases.values())


def test_codes_are_zero_padded_but_never_truncated(evaluate):
    rows = [("8", 1, 2), ("8", 123, 45), ("8", None, 2)]
    assert evaluate(
        municipality_code("a", "b", "c"), rows, "a string, b long, c long"
    ) == ["80102", "812345", None]
    assert evaluate(
        site_key("a", "b"), [(7, 1), (7, 10), (7, None)], "a long, b long"
    ) == ["7.1", "7.10", None]


def test_timestamp_formatting_ignores_session_time_zone(evaluate):
    timestamp = parse_time("a")
    formatted = evaluate(
        array(stamp_text(timestamp), date_text(timestamp), time_text(timestamp)),
        ["2025-03-09 02:30:59"],
    )
    assert formatted == [["2025-03-09 02:30:59", "09/03/2025", "02:30"]]


def test_round_share_rounds_half_away_from_zero(evaluate):
    pairs = [
        (part, total)
        for total in (*range(-40, 200), 800, 20_000, 60_000)
        for part in range(-20, 120)
    ]
    assert evaluate(round_share("a", "b"), pairs, "a long, b long") == [
        rounded_share(*pair) for pair in pairs
    ]


def test_scaling_rounds_half_to_even(evaluate):
    rows = [
        (n, part, total)
        for n in (*range(-7, 8), 10**17 + 1)
        for part in range(-3, 5)
        for total in (-4, -2, 3, 6)
    ]
    scaled = evaluate(scale_half_even("a", "b", "c"), rows, "a long, b long, c long")
    assert scaled == [round(Fraction(n * part, total)) for n, part, total in rows]


def test_votes_from_weight_avoids_floating_point_error(evaluate):
    rows = [(100, 0.145), (100, 0.1449), (5000, 0.0001), (0, 0.5)]
    assert evaluate(
        votes_from_weight(vote_weight("a", "b")), rows, "a long, b double"
    ) == [15, 14, 1, 0]


def test_deterministic_sum_is_independent_of_partitioning(spark):
    terms_df = spark.range(1, 5000).selectExpr("(id % 7 - 2) / id AS term")
    sums = {
        terms_df.repartition(num_partitions)
        .agg(deterministic_sum(col("term")))
        .first()[0]
        for num_partitions in (1, 3, 11)
    }
    assert [float(total) for total in sums] == [
        pytest.approx(sum((n % 7 - 2) / n for n in range(1, 5000)), abs=1e-11)
    ]


def test_parse_json_strict_accepts_only_well_formed_objects(evaluate):
    invalid = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        '{"n": 1}, "m": 2',
        "{'n': 1}",
        '[{"n": 1}]',
        "7",
        "null",
        "",
        None,
    ]
    parsed = evaluate(
        parse_json_strict("a", "struct<n int>"), [' {"n": 1}\n', '{"n": "x"}', *invalid]
    )
    assert parsed == [{"n": 1}, {"n": None}] + [None] * len(invalid)


def test_parse_json_map_nulls_only_values_with_schema_mismatch(evaluate):
    parsed = evaluate(
        parse_json_map("a", "struct<n int>"), ['{"b": {"n": 1}, "a": 5, "c": {"n": 3}}']
    )
    assert parsed == [[("b", {"n": 1}), ("a", None), ("c", {"n": 3})]]


def test_split_cells_round_trips_csv_lines(evaluate):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices('ab ,|"\\ñ', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    for separator in ",|":
        assert (
            evaluate(
                split_cells("a", separator), [csv_line(row, separator) for row in rows]
            )
            == rows
        )
    assert evaluate(
        length(split_cells("a", ",")[1]), [csv_line(["x", 'a",' * 100_000])]
    ) == [300_000]

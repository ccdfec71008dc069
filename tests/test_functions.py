"""Test scalar SQL expressions against Python reference results."""

import math
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from shelfgauge.functions import dates, numbers, statistics, text
from shelfgauge.functions.sql import literal, is_in
from tests.brute_force import two_sided_p_value

spark_property_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate_expression(
    spark, expression: str, values: list, data_type: str = "STRING"
) -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"no INT, x {data_type}"
    ).coalesce(1)
    return [row[1] for row in sorted(df.selectExpr("no", expression).collect())]


def test_parse_price_strips_currency_formatting_and_rejects_invalid_numbers(spark):
    cases = {
        "185": 185.0,
        "KES 1,250.00": 1250.0,
        "KSH\N{NO-BREAK SPACE}199": 199.0,
        "\N{EM SPACE}-5\n": -5.0,
        ".5": 0.5,
        "70.": 70.0,
        "+2.5E2": 250.0,
        "KKESSH7": 7.0,
    }
    cases |= dict.fromkeys(
        [
            "kes 50",
            "12.5f",
            "1d",
            "inf",
            "NaN",
            "1e999",
            "-1e999",
            "0x1F",
            "1 250",
            "١٢",
            ".",
            "",
            None,
        ]
    )
    assert evaluate_expression(spark, text.parse_price("x"), list(cases)) == list(
        cases.values()
    )


@spark_property_settings
@given(
    strategies.lists(
        strategies.text("0123456789.eE+- ", max_size=6), min_size=200, max_size=200
    )
)
def test_parse_number_matches_python_float(spark, cells):
    def parse_finite_float(cell):
        try:
            return float(cell) if math.isfinite(float(cell)) else None
        except ValueError:
            return None

    assert evaluate_expression(spark, text.parse_number("x"), cells) == [
        parse_finite_float(cell) for cell in cells
    ]


@spark_property_settings
@given(
    strategies.lists(
        strategies.text("ABZÉÑΣΟ'-4 新🌾", max_size=8), min_size=100, max_size=100
    )
)
def test_title_case_capitalizes_each_letter_sequence(spark, names):
    expected = [
        re.sub("[A-ZÉÑΣΟ]+", lambda match: match[0].title(), name) for name in names
    ]
    assert evaluate_expression(spark, text.title_case("x"), names) == expected


@spark_property_settings
@given(
    strategies.lists(
        strategies.floats(allow_nan=False, allow_infinity=False),
        min_size=100,
        max_size=100,
    )
)
def test_format_decimal_round_trips_without_scientific_notation(spark, values):
    for value, formatted in zip(
        values,
        evaluate_expression(spark, numbers.format_decimal("x"), values, "DOUBLE"),
    ):
        assert re.fullmatch(r"-?\d+\.\d+", formatted) and float(formatted) == value


def test_format_decimal_uses_shortest_representation(spark):
    values = [2.0, 0.25, 1e7, 12345678.5, 1e-4, -2.5e-7, 2e23, 0.1 + 0.2]
    shortest = [format(Decimal(repr(value)), "f") for value in values]
    expected = [digits if "." in digits else f"{digits}.0" for digits in shortest]
    assert (
        evaluate_expression(spark, numbers.format_decimal("x"), values, "DOUBLE")
        == expected
    )


def test_file_name_date_extraction_prefers_iso_format_then_leftmost_match(spark):
    cases = {
        "a_2026-01-15.csv": date(2026, 1, 15),
        "b_02-03-2026.xlsx": date(2026, 3, 2),
        "01-02-2026_saved_2026-04-05_or_2026-04-06": date(2026, 4, 5),
        "2026-13-45_02-03-2026": None,
        "29-02-2026": None,
        "0000-01-01": None,
        "latest.csv": None,
    }
    expression = dates.parse_date(dates.extract_date_string("x"))
    assert evaluate_expression(spark, expression, list(cases)) == list(cases.values())


def test_week_label_spans_year_boundary(spark):
    days = [date(2025, 12, 29), date(2026, 1, 4)]
    assert (
        evaluate_expression(spark, dates.week_label("x"), days, "DATE")
        == ["2025-12-29/2026-01-04"] * 2
    )


def test_contains_phrase_matches_literally_and_ignores_only_ascii_case(spark):
    names = ["x 50%_OFF é", "50 and off é", "50%_off É"]
    assert evaluate_expression(
        spark, text.contains_phrase("x", "50%_Off é"), names
    ) == [True, False, False]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b\\u0041",
        "${java.home}",
        "{x}",
        "\n:y?\0🌾",
        -3,
        0.1,
        date(2026, 1, 2),
    ],
)
def test_sql_literals_round_trip(spark, value):
    query = f"SELECT {literal(value)} FROM {{one}} WHERE NOT {is_in('id', [])}"
    assert spark.sql(query, one=spark.range(1)).first()[0] == value


def test_p_values_match_t_tables_closed_forms_and_numerical_integration(spark):
    cases = {
        (0.0, 5.0): 1.0,
        (2.228138851986, 10.0): 0.05,
        (-12.706204736175, 1.0): 0.05,
        (1e9, 1.0): 2 * math.atan(1e-9) / math.pi,
        (30.0, 2.0): 1 - 30 / math.sqrt(902),
        (6.0, 1e14): math.erfc(6 / math.sqrt(2)),
        (1e200, 3.0): 0.0,
    }
    cases |= {
        (t, dof): two_sided_p_value(t, dof)
        for t in (0.01, 1.0, 5.0)
        for dof in (1.3, 7.5, 250.0, 4e4)
    }
    expression = statistics.two_sided_p_value("x[0]", "x[1]")
    actual = evaluate_expression(
        spark, expression, [list(case) for case in cases], "ARRAY<DOUBLE>"
    )
    assert actual == pytest.approx(list(cases.values()), rel=1e-8, abs=0)

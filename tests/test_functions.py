"""Boundary tests for parsers, cost tiers and number formatting."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tallymill.functions import costs, formatting, measures, parsing, text
from tests.tables import make_df, create_session


def assert_function_outputs(spark, function, cases: dict, *input_types: str) -> None:
    """Assert that `function` maps each key of `cases` (a value or tuple of `input_types`) to its expected value."""
    columns = {
        f"c{index}": sql_type
        for index, sql_type in enumerate(input_types or ["string"])
    }
    df = make_df(
        spark, [key if isinstance(key, tuple) else (key,) for key in cases], **columns
    )
    assert (
        dict(zip(cases, (row[0] for row in df.select(function(*columns)).collect())))
        == cases
    )


def make_null_cases(*invalid_inputs: str) -> dict:
    return dict.fromkeys([None, "", " ", "NULL", *invalid_inputs])


PARSER_CASES = {
    parsing.trim: {
        "\t a b\x00\r": "a b",
        "\xa0a ": "\xa0a",
        " ": "",
        "a\nb": "a\nb",
        None: None,
    },
    parsing.non_empty: {" a": "a", "NULL": "NULL", "\t": None},
    parsing.cleaned: {" a": "a", "nulls": "nulls"} | make_null_cases(" nUll\t"),
    parsing.flag: {
        "1": True,
        " 1\t": True,
        "01": False,
        "true": False,
        "": False,
        None: False,
    },
    parsing.integer: {"007": 7, " -3\t": -3, "+2": 2, str(2**63 - 1): 2**63 - 1}
    | make_null_cases("1.0", "1e3", "٣", "1 2", "7\x7f", str(2**63)),
    parsing.small_integer: {str(-(2**31)): -(2**31)} | make_null_cases(str(2**31)),
    parsing.hour_of_day: {"0": 0, "-0": 0, "023": 23, "+9": 9}
    | make_null_cases("24", "-1", "100"),
    parsing.number: {
        "1.2E3": 1200,
        "-.5": Decimal("-0.5"),
        "7.": 7,
        "0.00005": Decimal("0.0001"),
        "0.00004": 0,
    }
    | {"1E-9999999": 0}
    | make_null_cases(
        "NaN", "Infinity", "$5", "1,204.5", "1e14", "1d", ".", "1E9999999"
    ),
    parsing.iso_date: {" 2024-02-29": date(2024, 2, 29)}
    | make_null_cases("2023-02-29", "2024-1-2", "2024-01-02 x"),
    parsing.short_date: {
        "1/2/23": date(2023, 1, 2),
        "02/29/00 ": date(2000, 2, 29),
        "12/31/99": date(2099, 12, 31),
    }
    | make_null_cases("2/30/23", "0/1/23", "1/2/2023"),
    parsing.compact_date: {"20240229": date(2024, 2, 29)}
    | make_null_cases("20240230", "2024011", " 20240101", "00000101"),
    parsing.offset_minutes: {"+05:30": 330, " -03:30": -210, "-00:30": -30}
    | make_null_cases("5:30", "+0530"),
    text.normalize: {"l'Étoile": "ltoile", "République,": "rpublique", "1789": ""},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_null_for_invalid_input(spark, parser, ansi):
    assert_function_outputs(
        create_session(spark, {"spark.sql.ansi.enabled": ansi}),
        parser,
        PARSER_CASES[parser],
    )


def test_number_parser_matches_python_decimal_on_all_short_strings(spark):
    def parse_decimal(raw):
        try:
            value = Decimal(raw)
        except InvalidOperation:
            return None
        return (
            value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(value) < 10**14
            else None
        )

    inputs = [
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product("+-.e05 ", repeat=length)
    ]
    edge_cases = [
        "1E-999999",
        "-5e-00010000",
        "0e999999",
        "1e999999",
        "1" * 20 + "e-1",
        "0" * 50 + "1",
    ]
    assert_function_outputs(
        spark, parsing.number, {raw: parse_decimal(raw) for raw in inputs + edge_cases}
    )


def test_non_finite_doubles_become_null(spark):
    cases = {
        -1.5: -1.5,
        1e308: 1e308,
        float("nan"): None,
        float("inf"): None,
        float("-inf"): None,
    }
    assert_function_outputs(spark, measures.finite, cases, "double")


def test_safe_divide_returns_default_unless_denominator_is_positive(spark):
    cases = {(1, 4): 0.25, (1, 0): -1, (1, -2): -1, (1, None): -1}
    assert_function_outputs(
        spark, lambda a, b: measures.safe_divide(a, b, -1), cases, "int", "int"
    )


def test_production_cost_tiers(spark):
    millions = {
        (19, 100): 50,
        (20, 100): 75,
        (49, 100): 75,
        (50, 100): 100,
        (13, 89): 44.5,
        (37, 106): 79.5,
        (1, 0): 0,
        (19, None): 25,
        (20, None): 50,
        (50, None): 75,
        (99, None): 75,
        (100, None): 100,
        (2**31, 100): 30,
        (None, 100): 30,
    }
    assert_function_outputs(
        spark,
        costs.production_cost,
        {key: m * 1e6 for key, m in millions.items()},
        "bigint",
        "int",
    )


def test_production_cost_accepts_custom_cost_model(spark):
    flat_model = costs.CostModel(per_minute=costs.Tiers((), 10))
    assert_function_outputs(
        spark,
        lambda *cols: costs.production_cost(*cols, flat_model),
        {(1, 7): 70, (900, 7): 70},
        "bigint",
        "int",
    )


def test_star_rating_upper_bounds_are_exclusive(spark):
    cases = {
        9_999: "★★★★★",
        10_000: "★★★★☆",
        50_000: "★★★☆☆",
        100_000: "★★☆☆☆",
        500_000: "★☆☆☆☆",
    }
    assert_function_outputs(
        spark, lambda cost: costs.star_label(costs.star_rating(cost)), cases, "double"
    )


def test_short_amount_selects_unit_before_rounding(spark):
    cases = {
        999: "$999",
        2_500: "$3K",
        999_600: "$1000K",
        1_250_000: "$1.3M",
        1e9: "$1.00B",
        None: None,
    }
    assert_function_outputs(spark, formatting.short_amount, cases, "double")


def test_format_fixed_rounds_half_up_without_thousands_separator(spark):
    cases = {1234.5: "1234,50 h.", 18 / 3600: "0,01 h.", 1.005: "1,01 h."}
    assert_function_outputs(
        spark,
        lambda hours: formatting.format_fixed(hours, 2, " h.", decimal_sep=","),
        cases,
        "double",
    )


def test_long_titles_are_truncated_by_code_points(spark):
    assert_function_outputs(
        spark,
        formatting.quoted_title,
        {"🎬" * 40: f'"{"🎬" * 40}"', "🎬" * 41: f'"{"🎬" * 37}..."', "": '""'},
    )


def test_rate_label_rounds_exact_binary_value_half_to_even(spark):
    counts = [
        (completed, total)
        for total in (16, 80, 400, 2000)
        for completed in range(total + 1)
    ]
    cases = {
        (completed, total): f"{completed / total * 100:.1f}%\t({completed}/{total})"
        for completed, total in counts
    }
    assert cases[1, 16] == "6.2%\t(1/16)"
    assert_function_outputs(
        spark,
        formatting.rate_label,
        cases | {(0, 0): "0.0%\t(0/0)"},
        "bigint",
        "bigint",
    )


def test_exact_format_has_at_least_one_decimal_place_and_no_exponent(spark):
    cases = {
        Decimal(raw): raw
        for raw in ("0.0", "-0.0001", "129.3465", "1.05", "30000000.0")
    }
    assert_function_outputs(spark, formatting.exact, cases, "decimal(18,4)")


def test_format_label_renders_null_as_empty_field(spark):
    assert_function_outputs(
        spark,
        lambda part: formatting.format_label("|", part, F.lit("x")),
        {"a": "a|x", None: "|x"},
    )

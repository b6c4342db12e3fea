"""Tests for casting columns to their declared types. The invalid values are synthetic."""

import math
import re
import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftgate.errors import SchemaError
from siftgate.functions.text import WHITE_SPACE
from siftgate.operators.conform import clean_strings, conform_schema, declared_types
from siftgate.session import scoped_settings

CASES = {
    "string": {
        "\t a \n": "a",
        "  ": None,
        "\x1f\xa0a b\x85": "a b",
        "\N{ZERO WIDTH SPACE} ": "\N{ZERO WIDTH SPACE}",
    },
    "int": {
        **{
            " 12 ": 12,
            "+02568": 2568,
            "1.0": 1,
            "7.": 7,
            "1e3": 1000,
            "2.568e+03": 2568,
            "1200E-2": 12,
        },
        **{
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
            "0e999999999999": 0,
            "-0.0": 0,
        },
        **dict.fromkeys(
            [
                "2147483648",
                "1.5",
                "1.0000000000000000000001",
                "1e-400",
                "1e400",
                "0x1F",
                "๒",
                "1 2",
                ".",
            ]
        ),
    },
    "bigint": {
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    },
    "float": {
        **{
            ".5": Decimal("0.50"),
            "1.005": Decimal("1.01"),
            "-0.125": Decimal("-0.13"),
            "1e-400": Decimal("0.00"),
        },
        **dict.fromkeys(
            ["NaN", "inf", "Infinity", "1d", "1f", "1,250.50", "1e16", "1e400", "0x1p3"]
        ),
    },
    "timestamp": {
        "2025/03/01": datetime(2025, 3, 1),
        "2025-03-09T02:30:00.123456": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "1677-09-22": datetime(1677, 9, 22),
        "2262-04-10 23:59:59": datetime(2262, 4, 10, 23, 59, 59),
        **dict.fromkeys(
            [
                "1677-09-21",
                "2262-04-11",
                "2569-01-01",
                "2025-02-29",
                "2025-3-1",
                "2025/03-01",
                "now",
            ]
        ),
        **dict.fromkeys(
            f"2025-03-01 {time}"
            for time in ["10:00", "24:00:00", "10:00:60", "10:00:00Z", "10:00:00."]
        ),
    },
    "boolean": {
        "TRUE": True,
        " 1": True,
        "False": False,
        "0": False,
        **dict.fromkeys(["yes", "t", "2", "1.0"]),
    },
}


def conform_values(spark, values, source_type, declared_type):
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {source_type}"
    )
    return (
        conform_schema(df, {"value": declared_type})
        .orderBy("place")
        .toArrow()["value"]
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("declared", CASES)
def test_casts_strings_to_declared_type_or_null(spark, declared, ansi):
    cases = {None: None, "": None, **CASES[declared]}
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, conform_values(spark, cases, "string", declared))) == cases
        )


def test_whitespace_matches_unicode_definition():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r"[+-]?[019]{0,11}\.?[05]{0,3}(e-?[0-9])?", fullmatch=True),
        min_size=60,
        max_size=120,
    )
)
def test_int_cast_matches_exact_arithmetic(spark, texts):
    def parse_exact_int(text):
        number = Fraction(text) if re.match(r"[+-]?\.?[0-9]", text) else None
        return (
            int(number)
            if number is not None
            and number.denominator == 1
            and -(2**31) <= number < 2**31
            else None
        )

    assert conform_values(spark, texts, "string", "int") == list(
        map(parse_exact_int, texts)
    )


def test_doubles_round_half_up_from_shortest_repr(spark):
    values = [
        sign * (10**power + step / 200)
        for sign in (1, -1)
        for power in range(16)
        for step in range(200)
    ]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert conform_values(
        spark, [*values, 1e16, math.nan, -math.inf], "double", "float"
    ) == [*expected, None, None, None]


def test_matches_names_case_insensitively_and_keeps_undeclared_columns(spark):
    df = spark.createDataFrame([(" 5 ", " as is ")], "PlanDay string, Note string")
    result = conform_schema(df, {"PLANDAY": "Int", "absent": "no such type"})
    assert result.first().asDict() == {"planday": 5, "note": " as is "}


def test_unknown_type_and_ambiguous_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="unknown type"):
        conform_schema(spark.range(1), {"id": "money"})
    with pytest.raises(SchemaError, match="letter case"):
        conform_schema(spark.sql("SELECT 1 AS id, 2 AS ID"), {})


def test_declared_types_default_to_source_schema(spark):
    df = spark.sql(
        "SELECT 1L AS id, 1.5 AS amount, '7' AS year, 'x' AS note, array(1) AS other"
    )
    assert declared_types(df, {"Year": "INT"}) == {
        "id": "bigint",
        "amount": "float",
        "year": "int",
        "note": "string",
    }


def test_clean_strings_does_not_truncate_and_is_idempotent(spark):
    text = "ก ข" * 20_000
    cleaned_df = clean_strings(
        spark.createDataFrame([(f"\n{text}\xa0", 1.005)], "note string, amount double")
    )
    assert (
        tuple(cleaned_df.first())
        == tuple(clean_strings(cleaned_df).first())
        == (text, 1.005)
    )

"""Test the column expressions on edge cases that a naive implementation gets wrong."""

import math

import pytest
from pyspark.sql.functions import col, lit

from cartonledger.functions.cartons import boxes_to_cartons, pack_size
from cartonledger.functions.labels import measure_label, get_sheet_labels
from cartonledger.functions.numbers import to_number
from cartonledger.functions.text import (
    match_header_leaders,
    is_blank,
    is_sku,
    location_of,
)
from cartonledger.rules import Rules


def apply_column_function(spark, func, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", func(col("value"))).collect())


def test_pack_size(spark):
    expected = {
        "Mint 10 Bars": 10,
        "10bars": None,
        "12 barrels": 12,
        "2.5 bars": 5,
        "5 bar 10 bars": 5,
        "B100 twin 20  BARS": 20,
        "10\N{NO-BREAK SPACE}bars": 10,
        "10\N{IDEOGRAPHIC SPACE}bars": 10,
        "１０ bars": 10,
        "٤𝟚 bars": 42,
        "9223372036854775807 bars": 2**63 - 1,
        "9223372036854775808 bars 5 bars": None,
        "1" * 200_000 + " boxes of 6 bars": 6,
        "kit": None,
        None: None,
    }
    assert apply_column_function(spark, pack_size, expected) == expected


def test_boxes_to_cartons_rounds_half_to_even(spark):
    expected = {
        10.0: 0,
        30.0: 2,
        50.0: 2,
        70.0: 4,
        -50.0: -2,
        -5.0: 0,
        1e21: None,
        1e308: None,
        None: None,
    }
    cartons = apply_column_function(
        spark, lambda boxes: boxes_to_cartons(lit(10), boxes), expected, "double"
    )
    assert cartons == expected
    assert math.copysign(1, cartons[-5.0]) == 1


def test_to_number(spark):
    valid_cases = {
        " 7 ": 7,
        "+3": 3,
        ".5": 0.5,
        "4.": 4,
        "1E2": 100,
        "-2e-1": -0.2,
        "\t1\r\n": 1,
        "\x0b1\x0c": 1,
    }
    invalid_inputs = [
        "tbd",
        "5d",
        "3f",
        "NaN",
        "Infinity",
        "1,000",
        "1_000",
        "0x10",
        "１２",
        "1e999",
        "1e",
        ".",
        "-",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(
        [*invalid_inputs, "1 2", "\x001", "1\N{NO-BREAK SPACE}", "1" * 200_000 + "x"]
    )
    assert apply_column_function(spark, to_number, expected) == expected


def test_location_is_parsed_from_warehouse_prefix(spark):
    expected = {
        "CA Main": "ca",
        "Canada": "ca",
        "tX-2": "tx",
        " CA": None,
        "Main TX": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, location_of, expected) == expected


def test_sku_prefixes_are_literal_and_case_sensitive(spark):
    expected = {"B1": True, "C": True, "b1": False, " B1": False, "": False, None: None}
    assert apply_column_function(spark, is_sku, expected) == expected
    expected_custom = {"X.1": True, "XY1": False, "B1": False}
    assert (
        apply_column_function(
            spark,
            lambda text: is_sku(text, Rules(sku_prefixes=("X.",))),
            expected_custom,
        )
        == expected_custom
    )


def test_only_ascii_whitespace_is_blank(spark):
    expected = {
        None: True,
        "": True,
        " \t\n": True,
        "\N{NO-BREAK SPACE}": False,
        "0": False,
    }
    assert apply_column_function(spark, is_blank, expected) == expected


def test_header_matches_all_leaders_by_prefix(spark):
    expected = {"tamsin promo": ["tam", "tamsin"], "tam.1": ["tam"], " tam": []}
    assert (
        apply_column_function(
            spark,
            lambda header: match_header_leaders(header, ["tam", "tamsin"]),
            expected,
        )
        == expected
    )


def test_labels(spark):
    assert "|".join(get_sheet_labels("ann")) == (
        "sku|flavor/口味|ca ann Sat/周六|ca ann Wed/周三|ca ann Additional/额外分配|quantity|ca ann Total/总数|"
        "|tx ann Sat/周六|tx ann Wed/周三|tx ann Additional/额外分配|quantity|tx ann Total/总数"
    )
    assert apply_column_function(
        spark, lambda leader: measure_label("wed", leader, lit("tx")), ["5%"]
    ) == {"5%": "tx 5% Wed/周三"}


@pytest.mark.parametrize(
    "mistake", [{"sku_prefixes": ()}, {"bars_per_carton": 0}, {"first_sheet": 16}]
)
def test_invalid_rules_raise_value_error(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        Rules(**mistake)

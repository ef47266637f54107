"""Tests for column expressions, using scalar inputs that can be verified by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tests.support import session_settings
from tipoff.functions import chances, codes, csv_fields, pairs, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression on column `x` returns the expected result for each input."""

    def assert_expression(expression, expected: dict, sql_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {sql_type}"
        )
        assert dict(input_df.select("x", expression).collect()) == expected

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_parse_bigint_accepts_only_signed_ascii_digits_in_range(check):
    invalid = dict.fromkeys(
        ["", " 1", "1\n", "1.0", "1e3", "٤", "+", "9223372036854775808", None]
    )
    valid = {"7": 7, "+07": 7, "-9223372036854775808": -(2**63)}
    check(text.parse_bigint(col("x")), {**valid, **invalid})


def test_parse_double_is_stricter_than_cast(check):
    invalid = dict.fromkeys(["NaN", "inf", "1d", "0x1p3", ".", "1e", " 1"])
    check(text.parse_double(col("x")), {"1.": 1.0, "-.5": -0.5, "2E-1": 0.2, **invalid})


def test_date_parsers_return_null_for_invalid_dates(check):
    invalid = dict.fromkeys(
        ["11/31/2003", "2/29/2019", "13/1/2000", "1/2/84", "TBD", "1/2/1984\t", None]
    )
    valid = {"11/2/1984": date(1984, 11, 2), " 02-29/2020 ": date(2020, 2, 29)}
    check(text.parse_month_day_year(col("x")), {**valid, **invalid})
    iso_cases = {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020-2-9": None}
    check(text.parse_iso_date(col("x")), iso_cases)


def test_clean_label_removes_first_apostrophe_and_all_spaces_and_ampersands(check):
    check(
        text.clean_label("x"),
        {"O'a's A&M": "Oa'sAM", "A’s\xa0B": "A’s\xa0B", " ": "", None: None},
    )


def test_replace_first_substitutes_only_first_match_literally(check):
    check(
        text.replace_first(col("x"), "_", lit("$1")),
        {"R1_6": "R1$16", "__": "$1_", "R": "R"},
    )
    null_string = lit(None).cast("string")
    check(
        text.replace_first(col("x"), "_", null_string), {"R1_6": None, "R6CH": "R6CH"}
    )


def test_parse_pair_id_returns_null_for_missing_or_invalid_parts(check):
    expected = {
        "2021_1102_1101": [2021, 1102, 1101],
        "2021_1101": [2021, 1101, None],
        " 2021 _tbd_+5_v2": [2021, None, 5],
        "": [None, None, None],
    }
    check(array(*pairs.parse_pair_id("x").values()), expected)


def test_pair_keys_sort_numerically_and_propagate_nulls(check):
    ordered = array(*pairs.ordered_pair("x", "100").values())
    check(ordered, {99: [99, 100], 1000: [100, 1000], None: [None, None]}, "bigint")
    check(pairs.composite_key("2021", "x"), {7: "2021_7", None: None}, "bigint")


def test_parses_seed_codes_and_slot_names(check):
    check(
        codes.parse_seed_number("x"),
        {"W01": 1.0, "W16a": 16.0, "W": None, "W1-2": None},
    )
    check(
        codes.parse_slot_round("x"),
        {"R1X6": 1, "R6CH": 6, "X16": 0, "r1X6": 0, "RX": 0, "": 0},
    )
    check(codes.region_seed("x"), {"X16a": 16, "X1": None, "R1W1": None})


def test_overall_seeds_follow_snake_order_across_regions(spark):
    ordered_codes = ["Y01", "Z01", "W01", "X01", "X02", "W02", "Z02", "Y02"]
    seeds_df = spark.createDataFrame(
        [(code,) for code in [*ordered_codes, "Y16", "y01"]], "code string"
    )
    parsed_cols = {
        "seed": codes.region_seed("code"),
        "region": codes.region_number("left(code, 1)"),
    }
    positions_df = seeds_df.withColumns(parsed_cols).select(
        "code", codes.snake_position("seed", "region")
    )
    assert dict(positions_df.collect()) == {
        **dict(zip(ordered_codes, range(1, 9))),
        "Y16": 64,
        "y01": None,
    }


def test_pick_favourite_returns_null_for_even_odds(check):
    check(
        chances.pick_favourite("x", "1", "2"),
        {0.51: 1, 55.0: 1, 0.0: 2, 0.5: None, None: None},
        "double",
    )


def test_log_loss_clips_extreme_probabilities(check):
    loss = F.round(chances.log_loss("1", "x"), 6)
    check(
        loss,
        {0.8: 0.223144, 0.0: 34.538776, -3.0: 34.538776, 55.0: 0.0, None: None},
        "double",
    )
    check(
        F.round(chances.improvement_over_coin_flip("x"), 6),
        {0.6: 13.419913, 0.693: 0.0},
        "double",
    )


def test_only_quote_aware_split_preserves_embedded_commas(check):
    long_field = 'a""' * 20_000
    expected = {
        ' a , "b, ""c""" ,': ["a", 'b, "c"', ""],
        '"open,x': ['"open', "x"],
        f'"{long_field}"': ['a"' * 20_000],
    }
    check(csv_fields.split_quoted_fields("x"), expected)
    check(
        csv_fields.split_plain_fields("x"),
        {' " 1" ,"a,b",",""x""': [" 1", '"a', 'b"', '"', '"x"']},
    )

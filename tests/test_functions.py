"""Edge-case tests for column expressions, with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import ts, create_df
from turnout import rules
from turnout.functions.aggregates import merge_partial_aggregates
from turnout.functions.dates import ceil_to_day, shift_months
from turnout.functions.encode import bucketize, to_flag, recode
from turnout.functions.geo import haversine_miles
from turnout.functions.numbers import parse_nonzero_amount
from turnout.functions.text import is_in, like_any


@pytest.fixture
def check(spark):
    """Return a function asserting that an expression on ``x`` maps each input to its expected value."""

    def assert_expression(data_type, expression, expected):
        df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert dict(df.select("x", expression).collect()) == expected

    return assert_expression


def test_is_in_ignores_only_case_and_trailing_spaces(check):
    expected = {
        "É": True,
        "é  ": True,
        " é": False,
        "é\t": False,
        "e": False,
        None: None,
    }
    check("string", is_in("x", ["É"]), expected)


def test_to_flag_is_zero_for_null_condition_and_its_negation(check):
    check(
        "string",
        to_flag(is_in("x", ["Y"])) + to_flag(~is_in("x", ["Y"])),
        {"Y": 1, "N": 1, None: 0},
    )


def test_like_any_without_wildcards_requires_full_match(check):
    expected = {
        "BH-": True,
        "bh-  ": True,
        "BH ": True,
        "BH": False,
        "BH-intake": False,
    }
    check("string", like_any("x", ["BH-", "BH "]), expected | {"BH-\n": False})


def test_like_any_wildcards_match_across_newlines_in_long_text(check):
    long_note = "Phys\n" + "x" * 5000 + "ASSIS"
    check(
        "string",
        like_any("x", ["%Phys%Assis%"]),
        {long_note: True, "Assis Phys": False},
    )


def test_recode_uses_default_for_unknown_and_null(check):
    expected = {"SPANISH; castilian ": 3, "English": 1, "Englishman": 4, None: 4}
    check("string", recode("x", rules.LANGUAGE_CODES, rules.OTHER_CATEGORY), expected)


def test_distance_between_bands_uses_default(check):
    expected = {0.0: 1, 6.0: 1, 6.5: 0, 7.0: 2, 90.0: 2, 90.1: 3, None: 0}
    check(
        "double",
        bucketize(F.col("x"), rules.DISTANCE_BANDS, rules.UNKNOWN_DISTANCE),
        expected,
    )


def test_rate_between_bands_uses_default(check):
    expected = {1 / 1001: 4, 1 / 1000: 2, 1 / 5: 2, 0.20005: 4, 3 / 5: 3, 2 / 3: 4}
    check("double", bucketize(F.col("x"), rules.RATE_BANDS, rules.OTHER_RATE), expected)


def test_bucketize_without_default_returns_null(check):
    expected = {-1: None, 0: 0, 1: 1, 2: 2, 14: 2, 15: 3, None: None}
    check("int", bucketize(F.col("x"), rules.DAY_GAP_BANDS), expected)


def test_amounts_are_rounded_exactly(check):
    expected = {
        "0.4": 0,
        "0.5": 1,
        "-2.5": -3,
        " 31000 ": 31000,
        "20000.49999999999999999": 20000,
    }
    check("string", parse_nonzero_amount(F.col("x")), expected)


def test_zero_and_malformed_amounts_parse_to_null(check):
    inputs = [
        "0",
        "0.00",
        "-0",
        "$18,500",
        "35k",
        "1e5",
        ".5",
        "5.",
        "+5",
        "7\n",
        "NaN",
        "",
        None,
    ]
    check("string", parse_nonzero_amount(F.col("x")), dict.fromkeys(inputs))


def test_shift_months_preserves_time_and_clamps_day(check):
    expected = {ts("2016-01-31 10:30"): ts("2016-02-29 10:30")}
    check("timestamp_ntz", shift_months(F.col("x"), 1), expected)


def test_ceil_to_day(check):
    expected = {
        ts("2015-03-01"): date(2015, 3, 1),
        ts("2015-03-01 00:00:00.000001"): date(2015, 3, 2),
        None: None,
    }
    check("timestamp_ntz", ceil_to_day("x"), expected)


def test_haversine_miles(spark):
    cases = {
        (42.0, -71.0, 42.0, -71.0): 0.0,
        (0.0, 0.0, 1.0, 0.0): 69.0941,
        (0.0, 179.5, 0.0, -179.5): 69.0941,
        (10.0, 20.0, -10.0, -160.0): 12436.937,
        (None, 0.0, 1.0, 0.0): None,
        (0.0, float("inf"), 1.0, 0.0): None,
        (0.0, 0.0, float("nan"), 0.0): None,
    }
    df = create_df(spark, "a double, b double, c double, d double", list(cases))
    miles = [row[0] for row in df.select(haversine_miles("a", "b", "c", "d")).collect()]
    assert miles == pytest.approx(list(cases.values()), abs=1e-3)


def test_merge_partial_aggregates_ignores_nulls(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (None, 2), (None, None)])
    merged_df = df.select(
        *(
            merge_partial_aggregates(agg_fn, "a", "b")
            for agg_fn in (F.sum, F.min, F.max)
        )
    )
    assert [tuple(row) for row in merged_df.collect()] == [
        (3, 1, 2),
        (2, 2, 2),
        (None,) * 3,
    ]


@pytest.mark.parametrize("conditions", rules.CODE_SETS.values())
def test_condition_code_prefixes_do_not_overlap(conditions):
    prefixes = sorted(
        pattern.rstrip("%") for codes in conditions.values() for pattern in codes
    )
    assert not [
        prefix
        for prefix, next_prefix in zip(prefixes, prefixes[1:])
        if next_prefix.startswith(prefix)
    ]

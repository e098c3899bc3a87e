"""Tests for row-level SQL expressions, checked against hand-computed values."""

import csv
import random
from datetime import date, datetime

import pytest

from tests.odd_data import INF, NAN
from tests.support import assert_rows, physical_plan, collect_records
from wakeline.functions import clock, evaluate_once, geo, rules, text


def assert_expression(spark, build_expr, expected: dict, input_type="STRING"):
    input_df = spark.createDataFrame(
        list(enumerate(expected)), f"i INT, x {input_type}"
    )
    assert_rows(
        input_df.selectExpr("i", f"{build_expr('x')} AS y"),
        enumerate(expected.values()),
    )


def value(spark, expression):
    return collect_records(spark.sql(f"SELECT {expression} AS y"))[0]["y"]


def test_number_parsing(spark):
    valid_cases = {
        "7": 7.0,
        " -7.5\t": -7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "nAn": NAN,
        "-inf": -INF,
        "Infinity": INF,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NA",
        "12,5",
        "1d",
        "1F",
        "0x1p3",
        "1_0",
        "1e",
        ".",
        "-",
        "-NaN",
        "\x017",
        "7\x00",
        "٣",
    ]
    assert_expression(spark, text.number, valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing(spark):
    valid_cases = {
        "7": 7,
        " 7 ": 7,
        "7.0": 7,
        "7.9": 7,
        "-7.9": -7,
        ".9": 0,
        "7e2": 700,
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "9.223372036854775808e18": None,
    }
    assert_expression(
        spark,
        text.whole_number,
        valid_cases
        | boundary_cases
        | dict.fromkeys([None, "", "NaN", "inf", "1e30", "seven"]),
    )


def test_timestamp_parsing_is_strict_and_uses_utc(spark):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        "2024-01-01T00:10:03",
        "2024-01-01 00:10:03.5",
        "2024-02-30 00:00:00",
        "2024-01-01 00:10:60",
        "2024-01-01",
    ]
    assert_expression(
        spark,
        text.utc_time,
        valid_cases
        | dict.fromkeys(
            [*invalid_inputs, "2024-01-01 00:10:03\n", "0000-01-01 00:00:00", None]
        ),
    )


def test_timestamp_truncation_rounds_down(spark):
    assert (
        value(spark, clock.time_text("timestamp_millis(-1)")) == "1969-12-31 23:59:59"
    )
    assert value(spark, clock.utc_day("timestamp_millis(-1)")) == date(1969, 12, 31)
    assert value(
        spark, clock.period_start("timestamp_millis(7199999)", clock.HOUR)
    ) == datetime(1970, 1, 1, 1)


def test_each_invalid_byte_becomes_one_replacement_character(spark):
    # The invalid UTF-8 sequences are synthetic test data.
    cases = {
        None: None,
        "é丸😀\n".encode(): "é丸😀\n",
        b"\xff\xfea": "��a",
        b"\xc3\xa9\xe4\xb8": "é��",
    }
    assert_expression(
        spark,
        text.utf8_text,
        cases | {b"a" * 100_000 + b"\xed\xa0\x80": "a" * 100_000 + "�" * 3},
        "BINARY",
    )


def test_csv_fields_match_stdlib_csv_reader(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('ab ,,""\\', k=rng.randint(1, 12))) for _ in range(500)
    ] + ['"' + 'x""' * 20_000 + '",y']
    assert_expression(
        spark, text.csv_fields, {line: next(csv.reader([line])) for line in lines}
    )


def test_vessel_groups(spark):
    groups = {
        30: "fishing",
        52: "tug",
        37: "pleasure",
        69: "passenger",
        70: "cargo",
        89: "tanker",
        90: "other",
    }
    assert_expression(spark, rules.vessel_group, groups | {None: "unknown"}, "BIGINT")


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [
        (("179.5D", "0D"), ("-179.5D", "0D"), 1),
        (("0D", "89D"), ("180D", "89D"), 2),
        (("10D", "20D"), ("-170D", "-20D"), 180),
    ],
)
def test_distance_uses_shortest_great_circle_arc(spark, start, end, degrees):
    assert value(spark, geo.distance_nm(start, end)) == pytest.approx(
        60.04046 * degrees
    )


def test_destination_is_inverse_of_bearing_and_distance(spark):
    start = ("179.2D", "61D")
    end = ("-178.4D", "59.5D")
    destination = geo.destination(
        start, geo.bearing(start, end), geo.distance_nm(start, end)
    )
    assert [value(spark, coordinate) for coordinate in destination] == pytest.approx(
        [-178.4, 59.5]
    )


def test_filters_do_not_reevaluate_expensive_expression(spark):
    df = evaluate_once(spark.range(9), digest="sha1(string(id))").filter(
        "digest > '1' AND digest < 'e'"
    )
    assert physical_plan(df).count("sha1(") == 1


def test_scientific_notation_is_parsed_without_precision_loss(spark):
    integer_cases = {
        "9.007199254740993e15": 9007199254740993,
        "-9.223372036854775808E18": -(2**63),
        "9.223372036854775808e18": None,
        "7.9999999999999999999e0": 7,
        " -.5e1 ": -5,
        "12e-1": 1,
        "0e99999999999": 0,
        "1e-99999999999": 0,
        "1e99999999999": None,
    }
    assert_expression(spark, text.whole_number, integer_cases)
    fraction_cases = {
        "7.0000000000000001e0": True,
        "70e-1": False,
        "7.25e2": False,
        "1e-400": True,
        "7": False,
        "7.": False,
    }
    assert_expression(spark, text.has_fraction, fraction_cases)

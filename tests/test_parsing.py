"""Test the field parsers on fixed cases and against plain Python. Malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.functions import parsing
from carelake.functions.text import plain
from carelake.ingest.cleaning import with_coordinates
from tests.building import make_df
from tests.comparing import collect_rows

CASES = {
    parsing.present: {
        **dict.fromkeys(parsing.MISSING_TOKENS),
        **{text: text for text in ("Nan", "NAPA", " NA", "na", " ")},
    },
    parsing.parse_number: {
        "12.5": Decimal("12.5"),
        " +7. ": 7,
        "-.5": Decimal("-0.5"),
        "1.2e+02": 120,
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "-0.0000004": 0,
        "999999999999.9999994": Decimal("999999999999.999999"),
        "0" * 60 + "1": 1,
        "0e99": 0,
        "1e-999999999": 0,
        "1e-99999999999": 0,
        **dict.fromkeys(
            ["999999999999.9999995", "1e12", "1e999999999", "1,204.5", "7..5", "-"]
        ),
        **dict.fromkeys(["NaN", "Infinity", "5d", "0x10", "\t5", "5\n", "٥", "1e", ""]),
    },
    parsing.parse_whole_number: {
        **dict.fromkeys(["01069", "1069.0", "1.069e3", " +1069", "1069.0000001"], 1069),
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1069.5", "07-089", ""]),
    },
    parsing.parse_date: {
        **dict.fromkeys(
            ["2022-09-03", "2022-9-3", "2022/09/03", " 9/3/2022 "], date(2022, 9, 3)
        ),
        **dict.fromkeys(
            ["2022-09-03 23:59", "2022-09-03T23:30-08:00"], date(2022, 9, 3)
        ),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2022-02-29", "2022-09", "2022", "20220903", "22-09-03", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["2022/09/03 10:00", "13/1/2022", "2022-09-031", "+2022-09-03", "today"]
        ),
    },
    parsing.parse_release_date: {
        "2022-1-5": date(2022, 1, 5),
        **dict.fromkeys(
            ["2023-04-31", " 2022-01-05", "2022-01-05T00:00", "2022/01/05", ""]
        ),
    },
    parsing.state_code: {
        "PA": "PA",
        "pa": "pa",
        **dict.fromkeys(["P1", "PAA", "PÉ", "PA\n"]),
    },
    parsing.parse_yes_no: {
        **dict.fromkeys(["yes", "YES", "yEs"], True),
        **dict.fromkeys(["No", "Y", "yes ", "yeſ"], False),
        **dict.fromkeys(["", "NA"]),
    },
    parsing.parse_rating: {
        "3": 3,
        "03": 3,
        "9": 9,
        **dict.fromkeys(["Not Available", "3.5", "-1", " 3", "٣", "2147483648", ""]),
    },
    plain: {"St. Mary's, Inc.": "STMARY'SINC", "hôpital\tß": "HôPITAL\tß", " ., ": ""},
}


def read(spark, parser, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "field string").repartition(1)
    return dict(collect_rows(df.select("field", parser("field"))))


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("reader", CASES)
def test_parser_returns_expected_values(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**CASES[reader], None: None}
    assert read(spark, reader, expected) == expected


def test_point_parses_to_both_coordinates_or_neither(spark):
    expected = {
        "POINT (-85.36 31.21)": (-85.36, 31.21),
        " -85.36\t 31.21": (-85.36, 31.21),
        "POINT (1 2 x)": (1, 2),
        "POINT (500 5e2)": (500, 500),
        **dict.fromkeys(
            ["POINT(1 2)", "POINT (1)", "POINT (1 2x)", "point (1 2)"], (None, None)
        ),
        **dict.fromkeys(["POINT (nan 2)", "POINT (1 1e999)", "NA", None], (None, None)),
    }
    points_df = with_coordinates(
        make_df(spark, [(text,) for text in expected], "point string"), "point"
    )
    assert {text: (lon, lat) for text, lon, lat in collect_rows(points_df)} == expected


def reference_parse_number(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    if not -(10**13) < Decimal(text) < 10**13:
        return None
    number = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return number if abs(number) < 10**12 else None


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text("0001234599..eE+- \t٥", max_size=9), min_size=50, max_size=200))
def test_parse_number_matches_python_decimal(spark, texts):
    assert read(spark, parsing.parse_number, texts) == {
        t: reference_parse_number(t) for t in texts
    }

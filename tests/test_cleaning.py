"""Tests for row validation of both feeds and for the audit of stored tables."""

from datetime import date
from decimal import Decimal

from carelake.defaults import TODAY
from carelake.ingest.checks import audit_tables
from carelake.ingest.cleaning import (
    accepted,
    rejected,
    validate_quality,
    validate_weekly,
)
from carelake.schema import ADULT_BEDS, ICU_BEDS, ICU_USED
from tests import building as build
from tests.building import friday, quality_row, row, weekly_row
from tests.comparing import collect_rows


def test_weekly_row_is_rejected_with_first_matching_reason(spark):
    cases = [
        ({}, None),
        (
            {"pk": "01014F", "zip": "#N/A N/A", "state": "PAA", "week": "2023-06-30"},
            None,
        ),
        ({"pk": "10001", "beds": "many"}, "bad_key"),
        ({"pk": "1.#IND"}, "bad_key"),
        ({"pk": None}, "bad_key"),
        ({"beds": "many", "icu_beds": "NA"}, "bad_number"),
        ({"fips": "1069.5"}, "bad_number"),
        ({"icu_beds": "NA", "week": "soon"}, "icu_missing"),
        ({"icu_used": ""}, "icu_missing"),
        ({"icu_beds": "10", "icu_used": "11", "week": "soon"}, "icu_over_capacity"),
        ({"icu_beds": "-999999", "icu_used": "5"}, "icu_over_capacity"),
        ({"week": "2022-02-30", "zip": "15213-1234"}, "bad_date"),
        ({"week": "2023-07-01", "zip": "15213-1234"}, "future_date"),
        ({"zip": "15213-1234"}, "too_wide"),
    ]
    feed = build.weekly_feed(spark, [weekly_row(**overrides) for overrides, _ in cases])
    assert collect_rows(validate_weekly(feed, TODAY), "reject_reason") == [
        (reason,) for _, reason in cases
    ]


def test_negative_measures_become_null_only_after_icu_capacity_check(spark):
    feed = build.weekly_feed(
        spark,
        [
            weekly_row(beds="0", icu_beds="10", icu_used="10"),
            weekly_row(beds="-1", icu_beds="10", icu_used="-999999"),
            weekly_row(beds="12.5", icu_beds="-999999", icu_used="-999999.0"),
        ],
    )
    assert collect_rows(
        accepted(validate_weekly(feed, TODAY)), ADULT_BEDS, ICU_BEDS, ICU_USED
    ) == [
        (0, 10, 10),
        (None, 10, None),
        (Decimal("12.5"), None, None),
    ]


def test_weekly_text_keeps_original_case_and_whitespace(spark):
    raw = weekly_row(state="pa", name=" Alpha ", address="N/A", city="Nan", zip="02134")
    cleaned_df = accepted(validate_weekly(build.weekly_feed(spark, [raw]), TODAY))
    assert collect_rows(cleaned_df)[0][-8:] == (
        "pa",
        " Alpha ",
        None,
        "Nan",
        "02134",
        1069,
        -85.36,
        31.21,
    )


def test_rejected_row_preserves_all_raw_fields(spark):
    raw = weekly_row(pk="NA", beds=" 1e1", name="")
    validated_df = validate_weekly(build.weekly_feed(spark, [raw]), TODAY)
    assert rejected(validated_df).first().raw.asDict() == raw


def test_quality_row_is_rejected_with_first_matching_reason(spark):
    cases = [
        (
            {
                "facility_id": "10001",
                "state": "P1",
                "rating": "junk",
                "emergency": None,
            },
            None,
        ),
        ({"state": "NULL", "zip_code": "-1.#IND", "release_date": TODAY}, None),
        ({"facility_id": "0100011", "state": "PAA"}, "bad_key"),
        ({"facility_id": ""}, "bad_key"),
        ({"release_date": date(2023, 7, 1), "state": "PAA"}, "future_date"),
        ({"state": "PAA"}, "too_wide"),
        ({"zip_code": "15213 "}, "too_wide"),
    ]
    feed = build.quality_feed(
        spark, [quality_row(**overrides) for overrides, _ in cases]
    )
    assert collect_rows(validate_quality(feed, TODAY), "reject_reason") == [
        (reason,) for _, reason in cases
    ]


def test_audit_counts_each_violating_row_once_per_rule(spark):
    hospitals = [
        row(pk="a", state="PAA", zip="123456"),
        row(pk="a"),
        row(pk=None),
        row(pk="b"),
    ]
    records = [
        row(pk="a", week=friday(), beds=-1, used=-1),
        row(pk="a", week=friday(), icu_beds=1, icu_used=2),
        row(pk="a", week=None, icu_used=2),
        row(pk="z", week=date(2023, 7, 1)),
    ]
    audit_df = audit_tables(
        build.hospitals(spark, hospitals),
        build.logistics(spark, records),
        build.quality(spark, [row(pk="b", release=TODAY)]),
        TODAY,
    )
    assert sorted(collect_rows(audit_df)) == [
        ("hospitals", "primary_key", 4, 3, False),
        ("hospitals", "width", 4, 1, False),
        ("logistics", "foreign_key", 4, 1, False),
        ("logistics", "icu_capacity", 4, 1, False),
        ("logistics", "non_negative", 4, 1, False),
        ("logistics", "not_future", 4, 1, False),
        ("logistics", "primary_key", 4, 3, False),
        ("quality", "foreign_key", 1, 0, True),
        ("quality", "not_future", 1, 0, True),
        ("quality", "primary_key", 1, 0, True),
    ]

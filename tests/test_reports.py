"""Test the seven reports on a small store against hand-computed results."""

from dataclasses import replace

import pytest

from carelake.plans.dashboard import (
    REPORTS,
    WeekNotLoadedError,
    publish_dashboard,
    read_dashboard,
)
from carelake.reports import absences, covid_changes, ratings, volumes
from carelake.sources.store import create_tables
from tests import building as build
from tests.building import friday, row
from tests.comparing import assert_same_rows, collect_rows

WEEK = friday(2)

HOSPITALS = [
    ("010001", "AL", "Alpha", "Dothan", 1069),
    ("010002", "AL", "Beta", "Boaz", 1095),
    ("080001", "DE", "Gamma", "Dover", 10001),
    ("390001", "PA", "Mercy", "Erie", 42049),
    ("390002", "PA", "Mercy", "Erie", 42049),
    ("390003", "PA", "Dale", None, 42003),
    ("390004", "PA", "Echo", "York", None),
    ("390005", "PA", "Foxtrot", "York", 42133),
    ("390006", "PA", "Golf", "York", None),
]
RECORDS = [
    ("010001", friday(1), 100, 10, 50, 5, 10),
    ("010001", friday(2), 100, 10, 80, 5, 16),
    ("010002", friday(1), 50, 0, 20, 0, 4),
    ("010002", friday(2), 50, 0, 20, 0, 1),
    ("080001", friday(1), 200, 20, 100, 10, 0),
    ("080001", friday(2), 200, 20, 150, 5, 30),
    ("390001", friday(1), 40, None, 10, None, 2),
    ("390001", friday(2), 40, None, 10, None, 5),
    ("390002", friday(1), 60, None, 30, None, 3),
    ("390002", friday(2), 60, None, 30, None, 7.5),
    ("390003", friday(1), 10, None, 5, None, 1),
    ("390003", friday(2), None, None, 5, None, 3),
    ("390004", friday(2), 30, None, 15, None, None),
    ("390004", friday(3), 30, None, 15, None, 2),
    ("390005", friday(-2), 20, None, 10, None, 1),
]
SNAPSHOTS = [
    ("010001", friday(-60), 3),
    ("010001", friday(-40), 3),
    ("010001", friday(-1), 4),
    ("010002", friday(-40), 3),
    ("080001", friday(-40), None),
    ("390001", friday(12), 5),
    ("390006", friday(-40), 2),
]

EXPECTED = {
    "records_loaded": [(friday(2), 7), (friday(1), 6), (friday(-2), 1)],
    # The week exactly 28 days earlier is excluded.
    "bed_utilization": [
        (friday(2), 480, 310, 30, 10, 62.5),
        (friday(1), 460, 215, 30, 15, 20),
    ],
    # Alpha counts under both of its ratings, and rating 5 comes from a later release.
    "usage_by_rating": [
        (3, pytest.approx(0.6), 0.5),
        (4, 0.8, 0.5),
        (5, 0.25, None),
        (None, 0.75, 0.25),
    ],
    # The first week has no pediatric value, so its total is null.
    "beds_used_trend": [
        (friday(-2), None, 1, None),
        (friday(1), 230, 20, 210),
        (friday(2), 320, 62.5, 257.5),
    ],
    # FIPS prefix 10 spans two states, and counties are cross-joined within each prefix.
    "state_covid_increase": [
        (1, "10", 30, 4, 26),
        (2, "10", 30, 10, 20),
        (3, "10", 16, 4, 12),
        (4, "42", 12.5, 1, 11.5),
        (5, "42", 12.5, 5, 7.5),
        (6, "10", 16, 10, 6),
        (7, "42", 3, 1, 2),
        (8, "42", 3, 5, -2),
        (9, "10", 1, 4, -3),
        (10, "10", 1, 10, -9),
    ],
    # The two Mercy hospitals are grouped; Gamma (zero baseline) and Dale (null city) are excluded.
    "hospital_covid_change": [
        (1, "Mercy", 12.5, 5, 7.5),
        (2, "Alpha", 16, 10, 6),
        (3, "Beta", 1, 4, 3),
    ],
    # Echo missed the previous week although it reported in this one; Golf never reported.
    "non_reporting_hospitals": [(1, "Echo", friday(3)), (2, "Foxtrot", friday(-2))],
}


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    def to_dicts(rows: list[tuple], columns: str) -> list[dict]:
        return [row(**dict(zip(columns.split(), values))) for values in rows]

    store = create_tables(spark, tmp_path_factory.mktemp("store"))
    store.hospitals.append(
        build.hospitals(spark, to_dicts(HOSPITALS, "pk state name city fips"))
    )
    records = to_dicts(RECORDS, "pk week beds ped_beds used ped_used covid")
    store.logistics.append(build.logistics(spark, records))
    store.quality.append(build.quality(spark, to_dicts(SNAPSHOTS, "pk release rating")))
    return store


@pytest.fixture(scope="module")
def output(filled, tmp_path_factory):
    """Publish the dashboard twice and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    assert [publish_dashboard(filled, output_dir, WEEK) for _ in range(2)] == [
        WEEK,
        WEEK,
    ]
    return output_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows_in_order(filled, name):
    assert collect_rows(REPORTS[name].of(filled.snapshot(), WEEK)) == EXPECTED[name]


def test_published_reports_match_latest_run(spark, output):
    assert {
        name: collect_rows(df)
        for name, df in read_dashboard(spark, output, WEEK).items()
    } == EXPECTED


def test_failed_run_preserves_published_reports(spark, store, output, monkeypatch):
    def failing_build(*_):
        raise OSError("out of space")

    store.logistics.append(build.logistics(spark, [row(pk="a", week=WEEK)]))
    failing_report = replace(REPORTS["usage_by_rating"], build=failing_build)
    monkeypatch.setitem(REPORTS, "usage_by_rating", failing_report)
    with pytest.raises(OSError):
        publish_dashboard(store, output, WEEK)

    published = read_dashboard(spark, output, WEEK)
    assert collect_rows(published["records_loaded"]) == EXPECTED["records_loaded"]


def test_publish_raises_when_week_is_not_loaded(filled, tmp_path):
    with pytest.raises(WeekNotLoadedError):
        publish_dashboard(filled, tmp_path, friday(0))
    assert list(tmp_path.iterdir()) == []


def test_latest_week_is_the_default(filled):
    weeks = volumes.available_weeks(filled.logistics.read())
    assert collect_rows(weeks) == [(friday(n), n == 3) for n in (3, 2, 1, -2)]


@pytest.mark.parametrize("k", [1, 2, 4])
def test_top_k_county_pairs_are_exact_when_prefix_has_more_than_k_counties(filled, k):
    tables = filled.logistics.read(), filled.hospitals.read()
    pairs = covid_changes.county_pair_increases(*tables, WEEK, k)
    assert collect_rows(pairs) == EXPECTED["state_covid_increase"][:k]


def test_corrected_reports_return_expected_rows(filled):
    logistics = filled.logistics.read()
    hospitals = filled.hospitals.read()
    assert_same_rows(
        ratings.usage_by_rating_asof(logistics, filled.quality.read(), WEEK),
        [(3, 1, 0.4, None), (4, 1, 0.8, 0.5), (None, 1, 0.75, 0.25)],
    )
    assert_same_rows(
        covid_changes.state_increases(logistics, hospitals, WEEK),
        [(1, "PA", 15.5, 6, 9.5), (2, "AL", 17, 14, 3)],
    )
    assert_same_rows(
        absences.missing_in_week(logistics, hospitals, WEEK),
        [("390005", "Foxtrot", friday(-2), 28)],
    )

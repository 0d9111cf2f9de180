"""Test boundary conditions of the analytics queries on small inputs with hand-computed results."""

from datetime import date, timedelta

from carelake.analytics import queries
from carelake.models.queries import covid_icu_regression
from carelake.reports import queries as reports
from tests.building import friday, row
from tests.comparing import assert_same_rows

JANUARY, APRIL, JULY = (date(2022, month, 1) for month in (1, 4, 7))


def sunday(week_offset: int = 0) -> date:
    return friday(week_offset) + timedelta(days=2)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [row(**dict(zip(columns.split(), values, strict=True))) for values in rows]


def test_coverage_expects_hospital_from_its_first_report_onward(run_on):
    records = table("pk week", ("a", friday()), ("b", friday(1)), ("unknown", sunday()))
    hospitals = table("pk state", ("a", "AL"), ("b", "AL"), ("never", "PA"))
    assert_same_rows(
        run_on(queries.reporting_coverage, logistics=records, hospitals=hospitals),
        [
            (friday(), "AL", 1, 1, 1, 1.0),
            (sunday(), "AL", 1, 0, 0, 0.0),
            (friday(1), "AL", 2, 1, 1, 0.5),
            (sunday(), None, 1, 1, 1, 1.0),
            (friday(1), None, 1, 0, 0, 0.0),
        ],
    )


def test_rollup_distinguishes_null_grouping_keys_from_totals(run_on):
    observations = [("a", 10, 1), ("b", 20, None), ("unknown", 5, None)]
    records = [
        row(pk=key, week=friday(), beds=beds, covid=covid)
        for key, beds, covid in observations
    ]
    hospitals = table("pk state fips", ("a", "AL", 1069), ("b", "AL", None))
    rollup_df = run_on(queries.capacity_rollup, logistics=records, hospitals=hospitals)
    assert_same_rows(
        rollup_df.drop(
            "collection_week", "adult_used", "icu_beds", "icu_used", "covid_icu"
        ),
        [
            ("county", "AL", 1069, 1, 10, 1),
            ("county", "AL", None, 1, 20, None),
            ("county", None, None, 1, 5, None),
            ("state", "AL", None, 2, 30, 1),
            ("state", None, None, 1, 5, None),
            ("nation", None, None, 3, 35, 1),
        ],
    )


def test_occupancy_uses_ownership_as_of_each_week(run_on):
    observations = [(0, 10, 1), (1, 10, 2), (2, 30, 45), (3, 0, 5), (4, 10, None)]
    records = [
        row(pk="a", week=friday(n), beds=beds, used=used)
        for n, beds, used in observations
    ]
    snapshots = [row(pk="a", release=friday(1), ownership="Public", emergency=True)]
    assert_same_rows(
        run_on(queries.occupancy_by_ownership, logistics=records, quality=snapshots),
        [
            (date(2022, 10, 1), None, None, 1, 1, 0.1, 0.1),
            (date(2022, 10, 1), "Public", True, 2, 1, 47 / 40, (0.2 + 1.5) / 2),
        ],
    )


def test_trailing_window_excludes_record_exactly_28_days_earlier(run_on):
    records = table(
        "pk week beds used covid",
        ("a", friday(0), 0, 5, 2),
        ("a", sunday(0), 10, None, None),
        ("a", friday(3), 10, 4, 8),
        ("a", friday(4), 30, 6, 5),
    )
    assert_same_rows(
        run_on(queries.trailing_occupancy, logistics=records),
        [
            ("a", friday(0), 1, None, 2, None),
            ("a", sunday(0), 2, None, 2, None),
            ("a", friday(3), 3, 0.9, 5, None),
            ("a", friday(4), 3, 0.25, 6.5, -3),
        ],
    )


def test_strain_episode_requires_at_least_90_percent_and_ignores_other_weekdays(run_on):
    usage = {
        friday(0): 9,
        sunday(0): 1,
        friday(1): 12,
        sunday(1): 10,
        friday(2): "8.999999",
    }
    usage |= {friday(3): 10, friday(5): 10}
    records = [
        row(pk="a", week=week, icu_beds=10, icu_used=used)
        for week, used in usage.items()
    ]
    records.append(row(pk="no beds", week=friday(), icu_beds=0, icu_used=0))
    assert_same_rows(
        run_on(queries.icu_strain_episodes, logistics=records),
        [
            ("a", friday(0), friday(1), 2, 1.2),
            ("a", sunday(1), sunday(1), 1, 1.0),
            ("a", friday(3), friday(3), 1, 1.0),
            ("a", friday(5), friday(5), 1, 1.0),
        ],
    )


def test_peak_breaks_ties_by_earliest_week(run_on):
    observations = [
        ("a", 0, 3),
        ("b", 0, 5),
        ("a", 1, 8),
        ("a", 2, 2),
        ("a", 3, None),
        ("c", 0, 0),
    ]
    records = [
        row(pk=key, week=friday(n), covid=beds)
        for key, n, beds in [*observations, ("d", 0, 9)]
    ]
    hospitals = table("pk fips", ("a", 1), ("b", 1), ("c", 2), ("d", None))
    assert_same_rows(
        run_on(queries.covid_peak_by_county, logistics=records, hospitals=hospitals),
        [
            (1, friday(0), 8, 2, friday(2), 2, 0.25),
            (2, friday(0), 0, 1, friday(0), 0, None),
        ],
    )


def test_reporting_gap_requires_at_least_14_days(run_on):
    weeks = {
        "a": [friday(0), friday(2), sunday(2), friday(4)],
        "b": [sunday(0)],
        "c": [friday(3)],
    }
    records = [row(pk=key, week=week) for key in weeks for week in weeks[key]]
    assert_same_rows(
        run_on(queries.reporting_gaps, logistics=records),
        [
            ("a", friday(0), friday(2), 1),
            ("b", sunday(0), None, 3),
            ("c", friday(3), None, 1),
        ],
    )


def test_missing_fridays_are_linearly_interpolated_by_day(run_on):
    beds_by_week = {
        friday(-1): None,
        sunday(0): 0,
        friday(1): None,
        friday(2): 12,
        sunday(3): 3,
    }
    records = [
        row(pk="a", week=week, covid=beds) for week, beds in beds_by_week.items()
    ]
    records.append(row(pk="only a Sunday", week=sunday(), covid=1))
    assert_same_rows(
        run_on(queries.fill_missing_weeks, logistics=records),
        [
            ("a", friday(1), 5, True),
            ("a", friday(2), 12, False),
            ("a", friday(3), 5, True),
        ],
    )


def test_exactly_three_times_the_median_is_not_an_outlier(run_on):
    beds = {"a": [0, 10, 29, 31, 90, "90.000001", None], "mostly empty": [0, 0, 500]}
    records = [
        row(pk=k, week=friday(n), beds=b) for k in beds for n, b in enumerate(beds[k])
    ]
    assert_same_rows(
        run_on(queries.bed_count_outliers, logistics=records),
        [("a", friday(0), 0, 30, "low"), ("a", friday(5), 90.000001, 30, "high")],
    )


def test_hospital_that_skips_a_release_is_dropped_and_then_added(run_on):
    snapshots = table(
        "pk release rating ownership",
        ("skips", JANUARY, 3, None),
        ("skips", JULY, 4, None),
        ("stays", JANUARY, None, "Public"),
        ("stays", APRIL, None, "Public"),
        ("stays", JULY, None, "PUBLIC"),
    )
    assert_same_rows(
        run_on(queries.quality_release_changes, quality=snapshots),
        [
            (APRIL, "skips", JANUARY, "dropped", 3, None),
            (JULY, "skips", APRIL, "added", None, 4),
            (JULY, "stays", APRIL, "changed", None, None),
        ],
    )


def test_transitions_count_null_and_unchanged_ratings(run_on):
    ratings = {"a": [3, 3, 3], "b": [3, None, 9], "alone": [1]}
    snapshots = [
        row(pk=key, release=release, rating=rating)
        for key in ratings
        for release, rating in zip((JANUARY, APRIL, JULY), ratings[key])
    ]
    assert_same_rows(
        run_on(queries.rating_transitions, quality=snapshots),
        [(3, 3, 2, 1, 2 / 3), (3, None, 1, 1, 1 / 3), (None, 9, 1, 1, 1.0)],
    )


def test_all_weeks_usage_counts_each_record_once_per_rating(run_on):
    observations = [
        ("a", 0, 10, 5),
        ("b", 0, 100, 100),
        ("a", 1, 0, 5),
        ("unrated", 2, 1, 1),
    ]
    records = [
        row(pk=k, week=friday(n), beds=beds, used=used)
        for k, n, beds, used in observations
    ]
    ratings = [
        ("a", JANUARY, 3),
        ("a", APRIL, 3),
        ("b", JULY, 3),
        ("b", friday(9), None),
    ]
    snapshots = table("pk release rating", *ratings)
    assert_same_rows(
        run_on(reports.usage_by_rating_all_weeks, logistics=records, quality=snapshots),
        [
            (friday(0), 3, 0.75, None),
            (friday(0), None, 1.0, None),
            (friday(1), 3, None, None),
        ],
    )


def test_all_weeks_increases_join_counties_on_unpadded_fips_prefix(run_on):
    observations = [("a", 0, 4), ("b", 0, 0), ("a", 1, 3), ("b", 1, 9), ("a", 3, 50)]
    records = [row(pk=key, week=friday(n), covid=beds) for key, n, beds in observations]
    hospitals = table("pk state fips", ("a", "AL", 1069), ("b", "DE", 10001))
    assert_same_rows(
        run_on(
            reports.state_covid_increase_all_weeks,
            logistics=records,
            hospitals=hospitals,
        ),
        [(friday(1), 1, "10", 9, 4, 5), (friday(1), 2, "10", 3, 4, -1)],
    )


def test_all_weeks_changes_aggregate_same_name_hospitals_and_break_ties_by_name(run_on):
    observations = [
        ("a", 0, 2),
        ("twin", 0, 3),
        ("a", 1, 0),
        ("a", 2, 7),
        ("z", 0, 1),
        ("z", 1, 6),
    ]
    records = [row(pk=key, week=friday(n), covid=beds) for key, n, beds in observations]
    records.append(row(pk="z", week=sunday(0), covid=99))
    hospitals = table(
        "pk name city", ("a", "Alpha", "X"), ("twin", "Alpha", "X"), ("z", "Zed", "X")
    )
    assert_same_rows(
        run_on(
            reports.hospital_covid_change_all_weeks,
            logistics=records,
            hospitals=hospitals,
        ),
        [(friday(1), 1, "Alpha", 0, 5, 5), (friday(1), 2, "Zed", 6, 1, 5)],
    )


def test_regression_returns_nulls_when_a_measure_has_zero_variance(run_on):
    points = {"AL": [(0, 0), (1, 2), (2, 1), (9, None)], "PA": [(1, 4), (3, 4)]}
    points["unknown"] = [(5, 1), (5, 2)]
    records = [
        row(pk=state, week=friday(n), covid=x, covid_icu=y)
        for state in points
        for n, (x, y) in enumerate(points[state])
    ]
    hospitals = table("pk state", ("AL", "AL"), ("PA", "PA"))
    assert_same_rows(
        run_on(covid_icu_regression, logistics=records, hospitals=hospitals),
        [
            ("AL", 3, 0.5, 0.5, 0.25),
            ("PA", 2, 0.0, 4.0, None),
            (None, 2, None, None, None),
        ],
    )

"""Data quality checks and reconciliation on small synthetic inputs with hand-computed results."""

from datetime import date, timedelta

from carelake.ingest import queries
from carelake.plans.queries import hospital_history
from carelake.schema import ADULT_BEDS, COVID_BEDS, ICU_BEDS, ICU_USED, WEEK
from tests.building import friday, quality_row, row, weekly_row
from tests.comparing import assert_same_rows

A, B, C = "010001", "010002", "010003"
JANUARY, APRIL, JULY, OCTOBER = (date(2022, month, 1) for month in (1, 4, 7, 10))
ALPHA = row(
    pk=A, state="AL", name="Alpha", address="1 Main St", city="Dothan", zip="36301"
)


def day(offset_days: int) -> date:
    return friday() + timedelta(days=offset_days)


def with_ingestion_metadata(*rows: dict) -> list[dict]:
    """Add row IDs from 1, defaulting to load 1 and a received date 7 days after the default week."""
    return [
        {"row_id": n, "load_id": 1, "received_on": day(7)} | r
        for n, r in enumerate(rows, 1)
    ]


def test_row_constraints_flag_negatives_and_ignore_unparseable_values(run_on):
    weekly = with_ingestion_metadata(
        weekly_row(pk="short", icu_beds="-999999", week="7/1/2023"),
        weekly_row(beds="-0", icu_beds="9", icu_used="9.0", week="2023-06-30"),
        weekly_row(beds="-many", icu_beds="NA", week="2099-02-30"),
    )
    quality = with_ingestion_metadata(
        *(quality_row(release_date=date(2023, m, d)) for m, d in [(6, 30), (7, 1)])
    )
    assert_same_rows(
        run_on(queries.check_row_constraints, weekly_feed=weekly, quality_feed=quality),
        [
            ("weekly", 1, "non_negative", ICU_BEDS),
            ("weekly", 1, "icu_capacity", ICU_USED),
            ("weekly", 1, "not_future", WEEK),
            ("quality", 2, "not_future", "release_date"),
        ],
    )


def test_type_and_width_checks_ignore_missing_values(run_on):
    weekly = with_ingestion_metadata(
        weekly_row(
            beds="1e12", fips="1069.5", week="2022-02-29", state="AL ", zip="123456"
        ),
        weekly_row(
            beds=" 1.2e+02 ", fips="1069.0", week=None, state="NULL", zip="#N/A N/A"
        ),
    )
    quality = with_ingestion_metadata(
        quality_row(zip_code="36301-1234", rating="Not Available")
    )
    assert_same_rows(
        run_on(queries.check_column_types, weekly_feed=weekly, quality_feed=quality),
        [
            ("weekly", 1, ADULT_BEDS, "1e12", "not_number"),
            ("weekly", 1, "fips_code", "1069.5", "not_number"),
            ("weekly", 1, WEEK, "2022-02-29", "not_date"),
            ("weekly", 1, "state", "AL ", "too_wide"),
            ("weekly", 1, "zip", "123456", "too_wide"),
            ("quality", 1, "zip_code", "36301-1234", "too_wide"),
        ],
    )


def test_primary_key_check_normalizes_date_formats_and_groups_nulls(run_on):
    cases = [
        {},
        {"week": "10/7/2022"},
        {"pk": "NA"},
        {"pk": None},
        {"week": "soon"},
        {"pk": B},
    ]
    weekly = with_ingestion_metadata(*(weekly_row(**overrides) for overrides in cases))
    quality = with_ingestion_metadata(quality_row(), quality_row(facility_id="10001"))
    assert_same_rows(
        run_on(queries.check_primary_key, weekly_feed=weekly, quality_feed=quality),
        [
            ("weekly", A, friday(), 2, 1, "repeated"),
            ("weekly", None, friday(), 2, 3, "null_key"),
            ("weekly", A, None, 1, 5, "null_key"),
        ],
    )


def test_foreign_key_check_uses_exact_match_on_accepted_rows(run_on):
    later_row = weekly_row(pk=B, week="2022-10-14")
    rejected_row = weekly_row(pk=C, icu_beds="")
    weekly = with_ingestion_metadata(
        weekly_row(), later_row, later_row, weekly_row(pk=B), rejected_row
    )
    quality = with_ingestion_metadata(
        quality_row(facility_id="10001"), quality_row(facility_id=B)
    )
    feeds = {"weekly_feed": weekly, "quality_feed": quality}
    assert_same_rows(
        run_on(queries.check_foreign_key, hospitals=[ALPHA], **feeds),
        [
            ("weekly", B, 3, friday(0), friday(1)),
            ("quality", B, 1, JANUARY, JANUARY),
            ("quality", "10001", 1, JANUARY, JANUARY),
        ],
    )


def test_change_detection_compares_each_row_only_with_stored_hospital(run_on):
    changed_row = quality_row(facility_name="ALPHA", address="", state="al")
    quality = with_ingestion_metadata(
        changed_row, changed_row, quality_row(), quality_row(facility_id=B)
    )
    expected_change = (
        A,
        "al",
        "ALPHA",
        None,
        "Dothan",
        "36301",
        "address,hospital_name,state",
    )
    assert_same_rows(
        run_on(
            queries.detect_changed_hospitals, quality_feed=quality, hospitals=[ALPHA]
        ),
        [(1, *expected_change), (2, *expected_change)],
    )


def test_insert_is_attributed_to_load_of_first_accepted_row(run_on):
    weekly = with_ingestion_metadata(
        weekly_row(pk=B, icu_used="99", load_id=1),
        weekly_row(pk=B, load_id=2),
        weekly_row(pk=B, load_id=1),
        weekly_row(pk=A, load_id=2),
    )
    stored_rows = [row(pk=A, week=friday())]
    quality = with_ingestion_metadata(quality_row(), quality_row())
    assert_same_rows(
        run_on(
            queries.load_row_counts,
            weekly_feed=weekly,
            quality_feed=quality,
            logistics=stored_rows,
        ),
        [
            ("weekly", 1, 2, 1, 1, 0),
            ("weekly", 2, 2, 0, 1, 1),
            ("quality", 1, 2, 0, 1, 1),
        ],
    )


def test_column_profile_counts_each_value_in_exactly_one_category(run_on):
    values = [None, "nan", "Nan", "-999999.0", "-9.99999e5", "-1", "0", "3"]
    weekly = with_ingestion_metadata(
        *(weekly_row(beds=value, covid="") for value in values)
    )
    profile = run_on(queries.feed_column_profile, weekly_feed=weekly)
    assert profile.count() == 8
    assert_same_rows(
        profile.filter(profile.column_name.isin(ADULT_BEDS, COVID_BEDS)),
        [
            (1, ADULT_BEDS, 2, 1, 2, 1, 2, 0, 3, 1.5),
            (1, COVID_BEDS, 8, 0, 0, 0, 0, *[None] * 3),
        ],
    )


def test_corrections_are_compared_numerically_with_stored_or_first_row(run_on):
    stored_row = row(pk=A, week=friday(), beds=90, ped_beds=10, used=80, ped_used=5)
    stored_row |= row(icu_beds=12, icu_used=9, covid="7.5", covid_icu=2)
    null_correction = weekly_row(pk=B, covid="-999999")
    weekly = with_ingestion_metadata(
        weekly_row(),
        weekly_row(pk=B),
        weekly_row(pk=B, icu_beds="12.0"),
        null_correction,
        null_correction,
    )
    assert_same_rows(
        run_on(queries.ignored_corrections, weekly_feed=weekly, logistics=[stored_row]),
        [
            (1, ADULT_BEDS, A, friday(), 90, 100.5),
            (4, COVID_BEDS, B, friday(), 7.5, None),
            (5, COVID_BEDS, B, friday(), 7.5, None),
        ],
    )


def test_report_is_lost_only_if_never_accepted_and_not_stored(run_on):
    weekly = with_ingestion_metadata(
        *(weekly_row(pk=key, icu_beds="") for key in (A, B, C, "short")),
        weekly_row(pk=A, zip="too wide", received_on=day(9)),
        weekly_row(pk=B),
    )
    assert_same_rows(
        run_on(
            queries.lost_reports,
            weekly_feed=weekly,
            logistics=[row(pk=C, week=friday())],
        ),
        [(A, friday(), 2, day(9), "too_wide")],
    )


def test_redelivery_of_stored_report_is_not_a_late_arrival(run_on):
    weekly = with_ingestion_metadata(
        weekly_row(icu_beds="", received_on=day(1)),
        weekly_row(received_on=day(7)),
        weekly_row(received_on=day(30)),
        weekly_row(week="2022-10-14", received_on=day(15)),
        weekly_row(week="2022-10-21", received_on=day(200)),
    )
    stored_rows = [row(pk=A, week=friday(2))]
    assert_same_rows(
        run_on(
            queries.delivery_delays,
            weekly_feed=weekly,
            logistics=stored_rows,
            hospitals=[ALPHA],
        ),
        [("AL", OCTOBER, 2, 1, 7.5, 8)],
    )


def test_feed_disagreements_compare_only_latest_attributes(run_on):
    weekly = with_ingestion_metadata(
        weekly_row(zip="99999"), weekly_row(address="1 MAIN ST.", city="Dóthan")
    )
    quality = with_ingestion_metadata(
        quality_row(facility_name="N/A"), quality_row(facility_id=B)
    )
    assert_same_rows(
        run_on(queries.feed_disagreements, weekly_feed=weekly, quality_feed=quality),
        [
            (A, "address", "1 MAIN ST.", "1 Main St", "spelling"),
            (A, "city", "Dóthan", "Dothan", "different"),
            (A, "hospital_name", "Alpha", None, "one_missing"),
        ],
    )


def test_correction_to_null_removes_value_from_total(run_on):
    reports = [(A, -1, "5"), (A, 7, "1"), (A, 7, "6"), (B, 7, "10"), (A, 14, "NA")]
    weekly = with_ingestion_metadata(
        *(weekly_row(pk=key, received_on=day(n), covid=v) for key, n, v in reports)
    )
    assert_same_rows(
        run_on(queries.weekly_totals_as_known, weekly_feed=weekly),
        [
            (friday(), day(-1), -1, 1, 5),
            (friday(), day(7), 7, 2, 16),
            (friday(), day(14), 14, 2, 10),
        ],
    )


def test_history_orders_by_release_date_and_treats_revert_as_new_version(run_on):
    releases = [(OCTOBER, "Alpha"), (JULY, "Typo"), (JULY, "Omega")]
    releases += [(JANUARY, "Alpha"), (APRIL, "Alpha")]
    quality = with_ingestion_metadata(
        *(quality_row(release_date=d, facility_name=name) for d, name in releases)
    )
    history = run_on(hospital_history, quality_feed=quality)
    assert_same_rows(
        history.select("version_no", "hospital_name", "valid_from", "valid_to"),
        [
            (1, "Alpha", JANUARY, JULY),
            (2, "Omega", JULY, OCTOBER),
            (3, "Alpha", OCTOBER, None),
        ],
    )

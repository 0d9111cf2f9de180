"""Tests for the scope and idempotency of store maintenance operations outside the regular load."""

from carelake.defaults import TODAY
from carelake.ingest.cleaning import accepted, validate_quality, validate_weekly
from carelake.plans import exports, summaries, upkeep
from carelake.schema import COVID_BEDS, HOSPITAL_PK, RATING, WEEK
from tests import building as build
from tests.building import friday, quality_row, row, weekly_row
from tests.comparing import assert_same_rows, collect_rows


def weekly(spark, *rows: dict):
    return accepted(validate_weekly(build.weekly_feed(spark, rows), TODAY))


def quality(spark, *rows: dict):
    return accepted(validate_quality(build.quality_feed(spark, rows), TODAY))


def row_for_week(week_offset: int, **overrides: object) -> dict:
    return weekly_row(week=str(friday(week_offset)), **overrides)


def test_corrections_rewrite_only_changed_partitions(spark, store):
    existing_df = weekly(
        spark, row_for_week(0), row_for_week(1), row_for_week(1, pk="000002")
    )
    upkeep.append_new_rows(store.logistics, existing_df)
    version = store.logistics.version().number
    corrections_df = weekly(
        spark,
        row_for_week(0),
        row_for_week(1, covid="9"),
        row_for_week(1, covid="NA"),
        row_for_week(2),
    )

    changes_df = upkeep.apply_corrections(store, corrections_df)

    assert_same_rows(
        changes_df,
        [("010001", friday(1), "updated"), ("010001", friday(2), "inserted")],
    )
    assert_same_rows(
        store.logistics.read_dates([friday(1)]).select(HOSPITAL_PK, COVID_BEDS),
        [("000002", 7.5), ("010001", None)],
    )
    assert upkeep.apply_corrections(store, corrections_df).isEmpty()
    assert store.logistics.version().number == version + 1
    assert store.logistics.dates_changed(version, version + 1) == {friday(1), friday(2)}


def test_append_upsert_and_backfill_are_idempotent(spark, store):
    quality_df = quality(spark, quality_row(), quality_row(facility_name="Renamed"))
    weekly_df = weekly(
        spark, weekly_row(fips="NA"), weekly_row(fips="7", point="POINT (1 2)")
    )

    actions = [
        upkeep.upsert_hospitals(store, quality_df).first().action for _ in range(2)
    ]
    backfill_flags = [
        upkeep.backfill_geography(store, weekly_df).first()[-2:] for _ in range(2)
    ]
    append_counts = [
        upkeep.append_new_rows(store.logistics, weekly_df).count() for _ in range(2)
    ]

    assert actions == ["inserted", "unchanged"]
    assert backfill_flags == [(True, True), (False, False)]
    assert append_counts == [1, 0]
    assert collect_rows(
        store.hospitals.read(), "hospital_name", "fips_code", "longitude"
    ) == [("Renamed", 7, -85.36)]


def test_summary_refreshes_only_changed_weeks_across_multiple_commits(spark, store):
    store.hospitals.append(build.hospitals(spark, [row(pk="010001", state="AL")]))
    upkeep.append_new_rows(
        store.logistics,
        weekly(spark, row_for_week(0), row_for_week(1), row_for_week(2)),
    )
    assert summaries.refresh_state_summary(store) is None

    upkeep.append_new_rows(
        store.logistics, weekly(spark, row_for_week(0, pk="000002"), row_for_week(1))
    )
    upkeep.apply_corrections(store, weekly(spark, row_for_week(2, covid="1")))
    store.logistics.compact()

    assert summaries.refresh_state_summary(store) == {friday(0), friday(2)}
    assert summaries.refresh_state_summary(store) == set()
    assert_same_rows(
        store.table(summaries.STATE_SUMMARY).read(),
        summaries.summarize_by_state(store.logistics.read(), store.hospitals.read()),
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    quality_df = build.quality(
        spark, [row(pk="a", release=friday(n), rating=n) for n in (2, 4)]
    )
    for weeks in ([0], [1, 2, 3]):
        logistics_df = build.logistics(
            spark, [row(pk="a", week=friday(n)) for n in weeks]
        )
        exports.export_hospital_weeks(
            logistics_df, build.hospitals(spark, []), quality_df, tmp_path
        )

    assert_same_rows(
        exports.read_hospital_weeks(spark, tmp_path).select(WEEK, RATING),
        [(friday(1), None), (friday(2), 2), (friday(3), 2)],
    )

"""Tests for file loads, equivalence with a row-by-row reference model, and failure recovery."""

from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from carelake.defaults import TODAY
from carelake.plans.drills import (
    LoadStopped,
    Stop,
    FaultInjectingStore,
    load_with_failures,
)
from carelake.plans.loading import (
    Batch,
    LoadCounts,
    load,
    load_quality_files,
    load_weekly_files,
)
from carelake.schema import (
    ADULT_BEDS,
    HOSPITAL_PK,
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    QUALITY_FEED,
    RATING,
    RELEASE_DATE,
    WEEK,
    WEEKLY_FEED,
)
from carelake.sources.scratch import get_scratch_root
from carelake.sources.store import create_tables, quarantine_layout
from tests.building import make_landed_df, quality_row, weekly_row, write_csv
from tests.stores import (
    reference_load,
    generate_backlog,
    make_batches,
    collect_loaded_tables,
    stored,
    get_table_versions,
)

A, B = "010001", "01014F"
FACT_FAILURE_POINTS = [Stop(LOGISTICS), Stop(LOGISTICS, midway=True)]


def test_incremental_loads_of_weekly_and_quality_files(store, tmp_path):
    def load_weekly(name: str, *rows: dict) -> LoadCounts:
        return load_weekly_files(
            store, [write_csv(tmp_path / name, WEEKLY_FEED, rows)], TODAY
        )

    def load_quality(name: str, release_date: str, *rows: dict) -> LoadCounts:
        files = {write_csv(tmp_path / name, QUALITY_FEED, rows): release_date}
        return load_quality_files(store, files, TODAY)

    def read_hospitals() -> list[tuple]:
        return stored(
            store.hospitals, HOSPITAL_PK, "hospital_name", "address", "fips_code"
        )

    initial_rows = [weekly_row(beds="100"), weekly_row(name="Other", beds="999")]
    assert load_weekly("1.csv", *initial_rows) == LoadCounts("weekly", 2, 0, 1, 1)
    assert load_weekly("1.csv", *initial_rows) == LoadCounts("weekly", 2, 0, 2, 0)
    load_weekly(
        "2.csv",
        weekly_row(beds="120"),
        weekly_row(name="New", week="10/14/2022", beds="110"),
    )
    assert stored(store.logistics, ADULT_BEDS) == [(100,), (110,)]
    assert read_hospitals() == [(A, "Alpha", "1 Main St", 1069)]

    renamed_row = quality_row(facility_name="Alpha Medical", address="")
    load_quality(
        "3.csv",
        "2022-01-01",
        renamed_row,
        quality_row(facility_id=B, facility_name="Bravo"),
    )
    assert read_hospitals() == [
        (A, "Alpha Medical", None, 1069),
        (B, "Bravo", "1 Main St", None),
    ]

    assert (
        load_quality("4.csv", "2022-01-01", renamed_row | {RATING: "5"}).rows_skipped
        == 1
    )
    load_quality(
        "5.csv", "2021-07-01", quality_row(facility_name="Old Alpha", rating="2")
    )
    load_weekly("6.csv", weekly_row(pk=B, fips="01095"))
    assert stored(store.quality, HOSPITAL_PK, RATING) == [(A, 2), (A, 3), (B, 3)]
    assert read_hospitals() == [
        (A, "Old Alpha", "1 Main St", 1069),
        (B, "Bravo", "1 Main St", None),
    ]


def test_rejected_rows_and_files_are_quarantined_exactly_once(store, tmp_path):
    # The truncated line and the short key are synthetic test data.
    lines = [weekly_row(), '010002,"cut', weekly_row(pk="123", city="NA")]
    files = [
        write_csv(tmp_path / "a.csv", WEEKLY_FEED, lines),
        write_csv(
            tmp_path / "b.csv",
            WEEKLY_FEED,
            [weekly_row()],
            list(WEEKLY_FEED.headers)[1:],
        ),
    ]
    rejected_files = {f"file:{files[1]}": "missing_column: hospital_pk"}
    assert load_weekly_files(store, files, TODAY) == LoadCounts(
        "weekly", 3, 2, 0, 1, rejected_files
    )
    tables_after_first_load = collect_loaded_tables(store)
    versions = get_table_versions(store)
    assert load_weekly_files(store, files, TODAY) == LoadCounts(
        "weekly", 3, 2, 1, 0, rejected_files
    )

    assert collect_loaded_tables(store) == tables_after_first_load
    assert get_table_versions(store) == versions
    columns = ("delivery", "place", "reject_reason", "detail", HOSPITAL_PK, "city")
    assert stored(store.quarantine(WEEKLY_FEED), *columns) == [
        ("a.csv", 3, "malformed_line", '010002,"cut', None, None),
        ("a.csv", 4, "bad_key", None, "123", "NA"),
        ("b.csv", 1, "missing_column", HOSPITAL_PK, None, None),
    ]


def test_future_dated_release_writes_no_hospitals_or_snapshots(store, tmp_path):
    files = {write_csv(tmp_path / "a.csv", QUALITY_FEED, [quality_row()]): "2023-07-01"}
    rejected_files = {f"file:{tmp_path}/a.csv": "future_release_date: 2023-07-01"}
    assert load_quality_files(store, files, TODAY) == LoadCounts(
        "quality", 0, 0, 0, 0, rejected_files
    )
    assert stored(store.hospitals) == stored(store.quality) == []


def test_files_with_same_name_keep_separate_quarantine_records(store, tmp_path):
    def load_invalid_row(folder: str, bad_key: str) -> None:
        file = write_csv(
            tmp_path / folder / "weekly.csv", WEEKLY_FEED, [weekly_row(pk=bad_key)]
        )
        assert load_weekly_files(store, [file], TODAY).rows_rejected == 1

    deliveries = [("w1", "111"), ("w2", "111"), ("w2", "222")]
    for delivery in [*deliveries, deliveries[0]]:
        load_invalid_row(*delivery)

    expected = [
        (f"file:{tmp_path}/{folder}/weekly.csv", 2, key) for folder, key in deliveries
    ]
    assert (
        stored(store.quarantine(WEEKLY_FEED), "path", "place", HOSPITAL_PK) == expected
    )


def test_releases_with_same_file_name_load_together_in_path_order(store, tmp_path):
    files = {
        write_csv(
            tmp_path / name / "q.csv", QUALITY_FEED, [quality_row(facility_name=name)]
        ): release_date
        for name, release_date in [("q2", "2021-07-01"), ("q1", "2022-01-01")]
    }
    assert load_quality_files(store, files, TODAY) == LoadCounts("quality", 2, 0, 0, 2)
    assert stored(store.hospitals, "hospital_name") == [("q2",)]


def test_hidden_file_is_rejected_and_reported(spark, store, tmp_path):
    files = [
        write_csv(tmp_path / n, WEEKLY_FEED, [weekly_row()])
        for n in ("a.csv", "_late.csv")
    ]
    scratch_before = set(Path(get_scratch_root(spark)).iterdir())

    counts = load_weekly_files(store, files, TODAY)

    assert counts.rows_inserted == 1 and "_late.csv (hidden_name" in str(counts)
    assert stored(store.quarantine(WEEKLY_FEED), "delivery") == [("_late.csv",)]
    assert set(Path(get_scratch_root(spark)).iterdir()) == scratch_before


def test_quality_load_rewrites_only_files_with_changed_hospitals(spark, store):
    def load_release(*rows: dict) -> set[str]:
        load(
            store,
            [
                Batch.of_landed_rows(
                    QUALITY_FEED, make_landed_df(spark, QUALITY_FEED, rows)
                )
            ],
            TODAY,
        )
        return set(store.hospitals.read().inputFiles())

    rows = [quality_row(facility_id=f"{n:06d}") for n in range(200)]
    files = load_release(*rows)
    versions = get_table_versions(store)
    assert load_release(*rows) == files and get_table_versions(store) == versions

    updated_files = load_release(*rows, rows[0] | {"facility_name": "Omega"})
    assert (
        len(files) == 16
        and len(files - updated_files) == len(updated_files - files) == 1
    )
    assert updated_files < load_release(*rows[1:], quality_row(facility_id="NEWONE"))
    assert store.hospitals.read().count() == 201


def test_load_skips_quarantine_files_of_other_deliveries(spark, store):
    def load_invalid_rows(*load_ids: int) -> None:
        df = make_landed_df(
            spark, WEEKLY_FEED, [weekly_row(pk="short", load_id=n) for n in load_ids]
        )
        load(store, [Batch.of_landed_rows(WEEKLY_FEED, df)], TODAY)

    table = store.quarantine(WEEKLY_FEED)
    load_invalid_rows(*range(100))
    delivery_file = (
        table.read().filter("delivery = '0'").selectExpr("input_file_name()").first()[0]
    )
    # Deliberately corrupt the other files so that reading any of them would fail.
    for url in set(table.read().inputFiles()) - {delivery_file}:
        Path(url.removeprefix("file://")).write_bytes(b"spoiled")
    version = table.version()

    load_invalid_rows(0)
    assert table.version() == version


@pytest.mark.parametrize("cuts", [(0, 80), (0, 9, 30, 80)])
def test_load_matches_row_by_row_reference_regardless_of_batching(spark, store, cuts):
    rows = generate_backlog(seed=len(cuts))
    for start, end in zip(cuts, cuts[1:]):
        load(store, make_batches(spark, rows[start:end]), TODAY)

    assert reference_load(rows) == [
        stored(store.hospitals, HOSPITAL_PK, "hospital_name", "fips_code"),
        stored(store.logistics, HOSPITAL_PK, WEEK, ADULT_BEDS),
        stored(store.quality, HOSPITAL_PK, RELEASE_DATE, RATING),
    ]
    tables_before_rerun = collect_loaded_tables(store)
    assert all(
        counts.rows_inserted == 0
        for counts in load(store, make_batches(spark, rows), TODAY)
    )
    assert collect_loaded_tables(store) == tables_before_rerun


def test_load_retried_after_failures_matches_uninterrupted_load(spark, store, tmp_path):
    rows = generate_backlog(seed=1)
    initial_batches = make_batches(spark, rows[:10])
    batches = make_batches(spark, rows[10:])
    baseline_store = create_tables(spark, tmp_path / "undisturbed")
    load(baseline_store, make_batches(spark, rows), TODAY)
    load(store, initial_batches, TODAY)
    existing_keys = set(stored(store.hospitals, HOSPITAL_PK))

    for failure_point in (
        Stop(HOSPITALS, midway=True),
        Stop(LOGISTICS),
        Stop(LOGISTICS, midway=True),
        Stop(QUALITY, midway=True),
        Stop(quarantine_layout(WEEKLY_FEED), midway=True),
    ):
        with pytest.raises(LoadStopped):
            load(FaultInjectingStore(store, failure_point), batches, TODAY)
        referenced_keys = {
            *stored(store.logistics, HOSPITAL_PK),
            *stored(store.quality, HOSPITAL_PK),
        }
        assert existing_keys | referenced_keys <= set(
            stored(store.hospitals, HOSPITAL_PK)
        )
    assert (
        store.logistics.unused_folders()
    ), "the stop should have left partial files behind"

    load(store, batches, TODAY)
    assert collect_loaded_tables(store) == collect_loaded_tables(baseline_store)
    assert list(Path(get_scratch_root(spark)).glob("staging-*")) == []


def test_load_with_failures_reads_feed_once_across_retries(spark, store):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda row_id: read_count.add(1) or row_id, "long"
    ).asNondeterministic()
    df = make_landed_df(
        spark, WEEKLY_FEED, [weekly_row(), weekly_row(), weekly_row(pk="short")]
    )
    batch = Batch.of_landed_rows(
        WEEKLY_FEED, df.withColumn("row_id", counting_udf("row_id"))
    )

    assert load_with_failures(store, [batch], TODAY, FACT_FAILURE_POINTS) == [
        LoadCounts("weekly", 3, 1, 1, 1)
    ]
    assert read_count.value == 3
    assert list(Path(get_scratch_root(spark)).glob("staging-*")) == []


def test_load_with_failures_matches_normal_load_on_null_duplicate_and_empty_input(
    spark, store, tmp_path
):
    # The invalid and duplicate rows are synthetic test data.
    edge_cases = [
        weekly_row(name=None),
        weekly_row(pk=None),
        weekly_row(week=None),
        weekly_row(),
        {},
    ]
    rows = [
        (WEEKLY_FEED, raw | {"row_id": row_id}) for row_id, raw in enumerate(edge_cases)
    ] * 2
    baseline_store = create_tables(spark, tmp_path / "plain")
    expected = [LoadCounts("weekly", 10, 6, 3, 1), LoadCounts("quality", 0, 0, 0, 0)]

    assert load(baseline_store, make_batches(spark, rows), TODAY) == expected
    assert (
        load_with_failures(store, make_batches(spark, rows), TODAY, FACT_FAILURE_POINTS)
        == expected
    )

    assert collect_loaded_tables(store) == collect_loaded_tables(baseline_store)
    assert stored(store.hospitals, HOSPITAL_PK, "hospital_name") == [(A, None)]
    assert stored(store.quarantine(WEEKLY_FEED), "place") == [(1,), (2,), (4,)]


def test_load_rejects_multiple_batches_per_feed(spark, store):
    with pytest.raises(ValueError):
        load(store, make_batches(spark, []) * 2, TODAY)

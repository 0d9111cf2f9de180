"""Tests for Table: writes are atomic and data files are immutable."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from carelake.schema import COVID_BEDS, HOSPITAL_PK, LOGISTICS, WEEK
from carelake.sources.store import Store, create_tables
from carelake.sources.table import Table
from tests import building as build
from tests.building import friday, row
from tests.comparing import collect_rows


def records(spark, *rows: tuple[str, int, int]):
    return build.logistics(
        spark, [row(pk=k, week=friday(n), covid=v) for k, n, v in rows]
    )


def collect_table_rows(df) -> list[tuple]:
    rows = collect_rows(df, HOSPITAL_PK, WEEK, COVID_BEDS)
    return sorted((key, (week - friday()).days // 7, beds) for key, week, beds in rows)


def read_file_contents(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_create_tables_preserves_rows_and_reset_preserves_schemas(spark, store):
    store.logistics.append(records(spark, ("a", 0, 1)))
    store.hospitals.append(build.hospitals(spark, [row(pk="a")]))
    store.quality.append(build.quality(spark, [row(pk="a", release=friday())]))

    before_reset = create_tables(spark, store.root).snapshot()
    after_reset = create_tables(spark, store.root, reset=True).snapshot()

    for name, df in before_reset.items():
        assert (df.count(), after_reset[name].count()) == (1, 0)
        assert df.dtypes == after_reset[name].dtypes


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path).hospitals.read()


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    store.logistics.append(records(spark, ("a", 0, 1)))
    failing_df = records(spark, ("b", 0, 2), ("c", 1, 3)).repartition(2)
    failing_df = failing_df.withColumn(
        HOSPITAL_PK, expr(f"IF({HOSPITAL_PK} = 'c', raise_error('x'), 'b')")
    )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(store.logistics, failing_df)
    store.logistics.append(records(spark, ("d", 0, 4)))

    assert collect_table_rows(store.logistics.read()) == [("a", 0, 1), ("d", 0, 4)]


def test_replace_from_same_table_preserves_reader_snapshot(spark, store):
    store.logistics.append(records(spark, ("a", 0, 1), ("b", 0, 2)))
    snapshot_df = store.logistics.read()
    store.logistics.replace(snapshot_df.filter(col(HOSPITAL_PK) == "b"))

    assert collect_table_rows(store.logistics.read()) == [("b", 0, 2)]
    assert collect_table_rows(snapshot_df) == [("a", 0, 1), ("b", 0, 2)]


def test_replace_dates_preserves_existing_files_and_other_partitions(
    spark, store, tmp_path
):
    records(spark, ("a", 0, 1), ("a", 1, 1), ("a", 2, 1)).write.parquet(
        str(tmp_path / "given")
    )
    table = store.logistics
    table.start_from(str(tmp_path / "given"))
    table.append(records(spark, ("b", 0, 2), ("b", 1, 2)))
    original_files = read_file_contents(tmp_path)
    version = table.version().number

    table.replace_dates(records(spark, ("c", 1, 3)), [friday(1), friday(2)])
    table.append(records(spark, ("d", 1, 4), ("d", 5, 4)))

    unchanged_rows = [("a", 0, 1), ("b", 0, 2)]
    assert collect_table_rows(table.read()) == [
        *unchanged_rows,
        ("c", 1, 3),
        ("d", 1, 4),
        ("d", 5, 4),
    ]
    assert original_files.items() <= read_file_contents(tmp_path).items()
    assert table.dates_changed(version, version + 2) == {
        friday(1),
        friday(2),
        friday(5),
    }


def test_compaction_rewrites_only_fragmented_partitions_and_reports_unused_folders(
    spark, store
):
    table = store.logistics
    table.append(records(spark, ("a", 0, 1), ("a", 1, 1)))
    table.append(records(spark, ("b", 1, 2)))
    unfragmented_files = table.read_dates([friday(0)]).inputFiles()
    assert table.unused_folders() == []

    table.compact()

    assert collect_table_rows(table.read()) == [("a", 0, 1), ("a", 1, 1), ("b", 1, 2)]
    assert table.read_dates([friday(0)]).inputFiles() == unfragmented_files
    assert len(table.read_dates([friday(1)]).inputFiles()) == 1
    assert [folder.endswith(str(friday(1))) for folder in table.unused_folders()] == [
        True,
        True,
    ]


def test_concurrent_write_conflict_raises_and_preserves_first_commit(
    spark, store, monkeypatch
):
    slow_writer = Store(spark, store.root).logistics
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        store.logistics.append(records(spark, ("a", 0, 1)))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(records(spark, ("b", 0, 2)))
    assert collect_table_rows(store.logistics.read()) == [("a", 0, 1)]


def test_append_rejects_column_type_mismatch(spark, store):
    with pytest.raises(ValueError, match=WEEK):
        store.logistics.append(
            records(spark, ("a", 0, 1)).withColumn(WEEK, lit("2022-10-07"))
        )


def test_copied_store_reads_only_its_own_files(spark, store, tmp_path):
    store.logistics.append(records(spark, ("a", 0, 1)))
    copied_df = Store(
        spark, shutil.copytree(store.root, tmp_path / "copy")
    ).logistics.read()

    assert collect_table_rows(copied_df) == [("a", 0, 1)]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_replace_buckets_overwrites_listed_buckets_and_appends_to_others(
    spark, store, tmp_path
):
    records(spark, ("a", 0, 1), ("b", 0, 1)).write.parquet(str(tmp_path / "given"))
    table = store.create(
        replace(LOGISTICS, name="by_key", partitioned=False, bucket=HOSPITAL_PK)
    )
    table.start_from(str(tmp_path / "given"))

    table.replace_buckets(records(spark, ("a", 0, 2), ("b", 0, 2), ("c", 0, 2)), ["a"])
    table.replace_buckets(records(spark), ["c"])

    assert collect_table_rows(table.read()) == [("a", 0, 2), ("b", 0, 1), ("b", 0, 2)]
    assert collect_table_rows(table.read_buckets(["b"])) == [("b", 0, 1), ("b", 0, 2)]


def test_dates_covers_partitions_and_external_files(spark, store, tmp_path):
    records(spark, ("a", 0, 1), ("a", 1, 1)).write.parquet(str(tmp_path / "given"))
    store.logistics.start_from(str(tmp_path / "given"))
    store.logistics.replace_dates(records(spark, ("a", 2, 1)), [friday(1), friday(2)])
    assert store.logistics.dates() == {friday(0), friday(2)}

"""Check every exact query against its reference SQL on typical, edge-case and empty data."""

from functools import partial

import pytest

from carelake import definitions
from carelake.catalogue import QUERIES
from carelake.concurrency import run_concurrently
from carelake.defaults import TODAY
from carelake.plans.application import run_pipeline_from_files
from carelake.plans.dashboard import read_dashboard_long_format
from tests.comparing import assert_matches_reference_sql, run_sql
from tests.odd_tables import write_edge_case_tables, write_tables

QUERIES_WITH_SQL = sorted(QUERIES.keys() & definitions.names())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - definitions.names())


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "usual": data_dir,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folders, name):
    def check_dataset(dataset: str) -> None:
        try:
            assert_matches_reference_sql(
                QUERIES[name](spark, folders[dataset]), name, folders[dataset]
            )
        except AssertionError as error:
            raise AssertionError(f"on the {dataset} tables: {error}") from error

    run_concurrently(spark, *(partial(check_dataset, dataset) for dataset in folders))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_query_returns_no_rows_for_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []


def test_dashboard_from_csv_files_matches_reference_sql_across_reruns(
    spark, data_dir, tmp_path
):
    def write_csv_files(table: str, release_date_expr: str) -> dict[str, str]:
        query = f"""
            SELECT file_name, {release_date_expr}, string_agg(line_text, chr(10) ORDER BY line_no)
            FROM {table} GROUP BY ALL"""
        release_dates = {}
        for name, release_date, text in run_sql(data_dir, query).fetchall():
            (tmp_path / name).write_bytes(text.encode())
            release_dates[str(tmp_path / name)] = release_date
        return release_dates

    weekly = list(write_csv_files("weekly_csv", "NULL"))
    quality = write_csv_files("quality_csv", "release_date")
    store_dir = tmp_path / "store"
    output_dir = tmp_path / "reports"
    for _ in range(2):
        week = run_pipeline_from_files(
            spark, weekly, quality, store_dir, output_dir, TODAY
        ).week
        assert_matches_reference_sql(
            read_dashboard_long_format(spark, output_dir, week),
            "files_to_dashboard",
            data_dir,
        )


@pytest.mark.parametrize(
    "name", ["load_quality", "audit_csv_files", "hospital_identity_groups"]
)
def test_query_matches_reference_sql_with_broadcast_joins_disabled(
    spark, folders, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("carelake.operators.skew.BROADCAST_BYTES", 0)
    assert_matches_reference_sql(
        QUERIES[name](spark, folders["odd"]), name, folders["odd"]
    )

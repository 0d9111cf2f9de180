"""End-to-end CLI tests, from CSV files to printed reports."""

import pytest

from carelake.cli import main
from carelake.plans import exports, summaries
from carelake.schema import QUALITY_FEED, WEEKLY_FEED
from carelake.sources.store import Store
from tests import building as build
from tests.building import friday, quality_row, row, weekly_row, write_csv


@pytest.fixture
def carelake(spark, tmp_path, capsys):
    """Return a function that runs a command on the test store and returns its exit code and output."""

    def run(command: str, *args: object) -> tuple[int, str]:
        exit_code = main([command, str(tmp_path / "store"), *map(str, args)])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run


@pytest.fixture
def weekly_file(tmp_path) -> str:
    rows = [weekly_row(), weekly_row(week="2022-10-14", covid="20"), weekly_row(pk="1")]
    return write_csv(tmp_path / "1-weekly.csv", WEEKLY_FEED, rows)


@pytest.fixture
def quality_file(tmp_path) -> str:
    return write_csv(
        tmp_path / "2-quality.csv", QUALITY_FEED, [quality_row(facility_name="Omega")]
    )


def test_individual_commands_run_in_sequence(
    spark, carelake, tmp_path, weekly_file, quality_file
):
    assert carelake("create-tables") == (0, "")
    assert carelake("load-weekly", weekly_file) == (
        0,
        "weekly: 3 rows read, 1 rejected, 0 skipped, 2 inserted\n",
    )
    assert carelake("load-quality", "2022-01-01", quality_file)[0] == 0
    assert carelake("compact")[0] == 0
    assert carelake("weeks") == (0, "2022-10-14\n2022-10-07\n")
    assert carelake("audit")[0] == 0

    exit_code, output = carelake("dashboard", tmp_path / "reports")
    assert (
        exit_code == 0
        and "hospital_covid_change for 2022-10-14" in output
        and "Omega" in output
    )

    assert (
        carelake("refresh-summary")[0]
        == carelake("export", tmp_path / "export")[0]
        == 0
    )
    assert (
        Store(spark, tmp_path / "store").table(summaries.STATE_SUMMARY).read().count()
        == 2
    )
    assert exports.read_hospital_weeks(spark, tmp_path / "export").count() == 2

    assert carelake("create-tables", "--reset")[0] == 0
    assert carelake("weeks") == (0, "")


def test_run_command_executes_full_pipeline(
    carelake, tmp_path, weekly_file, quality_file
):
    file_args = ["--weekly", weekly_file, "--quality", "2022-01-01", quality_file]
    exit_code, output = carelake("run", tmp_path / "reports", *file_args)
    assert exit_code == 0 and "quality: 1 rows read" in output and "Omega" in output


def test_failed_audit_blocks_report_generation(
    spark, store, carelake, tmp_path, weekly_file
):
    store.logistics.append(build.logistics(spark, [row(pk="orphan", week=friday())]))

    exit_code, output = carelake("run", tmp_path / "reports", "--weekly", weekly_file)

    assert exit_code == 1 and "logistics.foreign_key: 1 rows" in output
    assert not (tmp_path / "reports").exists()
    assert carelake("audit")[0] == 1


def test_user_errors_print_message_and_exit_nonzero(carelake, tmp_path, quality_file):
    def run_expecting_failure(*command: object) -> str:
        exit_code, output = carelake(*command)
        assert exit_code == 1
        return output

    assert "create it first" in run_expecting_failure("weeks")
    carelake("create-tables")
    assert "2-quality.csv (bad_release_date" in run_expecting_failure(
        "load-quality", "2022-02-30", quality_file
    )
    assert "2-quality.csv (missing_column" in run_expecting_failure(
        "load-weekly", quality_file
    )
    assert "nowhere.csv" in run_expecting_failure(
        "load-weekly", tmp_path / "nowhere.csv"
    )
    conflicting_args = [
        "--quality",
        "2022-01-01",
        quality_file,
        "--quality",
        "2022-07-01",
        quality_file,
    ]
    assert "two release dates" in run_expecting_failure(
        "run", tmp_path / "reports", *conflicting_args
    )
    assert "no weekly records" in run_expecting_failure(
        "dashboard", tmp_path / "reports"
    )
    assert "2022-10-07" in run_expecting_failure(
        "dashboard", tmp_path / "reports", "--week", "2022-10-07"
    )


def test_watch_loads_files_from_landing_directory(spark, store, carelake, tmp_path):
    build.weekly_feed(spark, [weekly_row()]).write.parquet(
        str(tmp_path / "landing" / "first")
    )
    assert (
        carelake("watch", "weekly", tmp_path / "landing", tmp_path / "progress")[0] == 0
    )
    assert store.logistics.read().count() == 1
    assert (
        "rows_read=1, rows_rejected=0, rows_skipped=0, rows_inserted=1"
        in carelake("loads")[1]
    )


def test_landed_file_is_journalled_resubmitted_and_withdrawn(store, carelake, tmp_path):
    assert "no ledger" in carelake("withdraw", "2023-01-02")[1]
    carelake("create-tables", "--ledger")
    write_csv(
        tmp_path / "landing" / "weekly" / "a.csv",
        WEEKLY_FEED,
        [weekly_row(pk=" 010001")],
    )

    carelake(
        "watch-files",
        tmp_path / "landing",
        tmp_path / "progress",
        "--today",
        "2023-01-02",
    )

    assert "rows_read=1, rows_malformed=0, rows_rejected=1" in carelake("journal")[1]
    assert carelake("resubmit") == (0, "weekly: 1 inserted\n")
    assert carelake("weeks") == (0, "2022-10-07\n")
    assert carelake("withdraw", "2023-01-02") == carelake("weeks") == (0, "")


def test_query_writes_full_result(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "audit_stored_tables", data_dir, "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 10


def test_files_can_be_checked_without_a_store(spark, capsys, weekly_file, quality_file):
    assert main(["check-files", "--weekly", weekly_file]) == 0
    assert "data_lines=3, malformed_lines=0, status=ok" in capsys.readouterr().out
    assert main(["check-files", "--quality", "2022-13-01", quality_file]) == 1
    assert "status=bad_release_date" in capsys.readouterr().out

"""Tests for reading CSV files from disk. The malformed lines and headers are synthetic."""

import gzip
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from carelake.defaults import TODAY
from carelake.functions.csv_line import split_fields, unescape
from carelake.schema import QUALITY_FEED, WEEKLY_FEED
from carelake.sources import csv_files
from carelake.sources.lines import (
    ConflictingReleaseDateError,
    read_dated_lines,
    read_lines,
)
from tests.building import (
    format_csv_line,
    make_csv_lines,
    make_df,
    quality_row,
    weekly_row,
    write_csv,
)
from tests.comparing import assert_same_rows, collect_rows


def scan_weekly(spark, *paths) -> csv_files.CsvScan:
    return csv_files.scan_csv(read_lines(spark, paths), WEEKLY_FEED, TODAY)


def test_parsing_is_independent_of_column_order_quoting_and_compression(
    spark, tmp_path
):
    raw = weekly_row(name='x "q", y', address="C:\\wing\\", city=" Erie ", zip="02134")
    columns = list(WEEKLY_FEED.headers)
    write_csv(tmp_path / "plain.csv", WEEKLY_FEED, [raw])
    write_csv(
        tmp_path / "a b+c%20é.csv", WEEKLY_FEED, [raw], ["note", *reversed(columns)]
    )
    quoted_lines = [
        format_csv_line(columns, quote_all=True),
        format_csv_line(map(raw.get, columns), quote_all=True),
    ]
    (tmp_path / "quoted.csv").write_bytes(
        ("\ufeff" + "\r\n".join(quoted_lines)).encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((tmp_path / "plain.csv").read_bytes())
    )

    assert_same_rows(
        scan_weekly(spark, tmp_path).values(),
        [(path.name, 2, *map(raw.get, columns)) for path in tmp_path.iterdir()],
    )


def test_malformed_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    header, valid_line = make_csv_lines(WEEKLY_FEED, [weekly_row()])
    lines = [
        "",
        'a,"cut off',
        "010002,NA",
        valid_line + ",",
        'a"b',
        '"a"b',
        header,
        '010003,"",x',
    ]
    scan = scan_weekly(spark, write_csv(tmp_path / "a.csv", WEEKLY_FEED, lines))

    assert_same_rows(
        scan.values().select("line_no", "hospital_pk", "collection_week", "zip"),
        [
            (4, "010002", None, None),
            (8, "hospital_pk", "collection_week", "zip"),
            (9, "010003", None, None),
        ],
    )
    scan.set_aside(str(tmp_path / "unread"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unread")).drop("path"),
        [
            ("a.csv", line_no, "malformed_line", lines[line_no - 2])
            for line_no in (3, 5, 6, 7)
        ],
    )
    assert collect_rows(scan.audit()) == [("a.csv", "", "", 7, 4, "ok")]


def test_very_long_quoted_field_is_not_truncated(spark, tmp_path):
    name = 'a "quoted", part ' * 20_000
    scan = scan_weekly(
        spark, write_csv(tmp_path / "a.csv", WEEKLY_FEED, [weekly_row(name=name)])
    )
    assert scan.values().first().hospital_name == name


def test_line_numbers_are_preserved_when_file_spans_partitions(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    line_counts = {"a.csv": 3000, "b.csv": 5, "c.csv": 40}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, count + 1)))

    lines_df, files_df = read_lines(spark, [tmp_path])
    assert_same_rows(
        lines_df.join(files_df, "file").select(
            "file_name", "header", "line_no", "line_text"
        ),
        [
            (name, "1", n, str(n))
            for name, count in line_counts.items()
            for n in range(1, count + 1)
        ],
    )


def test_each_rejected_file_is_reported_with_its_reason(spark, tmp_path):
    def write_quality_csv(name: str, columns=()) -> str:
        return write_csv(tmp_path / name, QUALITY_FEED, [quality_row()], columns)

    (tmp_path / "zero bytes.csv").touch()
    release_dates = {
        write_quality_csv("good.csv"): "2022-1-5",
        write_quality_csv("impossible.csv"): "2023-04-31",
        write_quality_csv("early.csv"): "2023-07-01",
        write_quality_csv("lacking.csv", list(QUALITY_FEED.headers)[2:]): "2023-04-31",
        tmp_path / "zero bytes.csv": "2022-01-05",
    }
    scan = csv_files.scan_csv(
        read_dated_lines(spark, release_dates), QUALITY_FEED, TODAY
    )

    assert collect_rows(scan.values(), "file_name", "release_date") == [
        ("good.csv", date(2022, 1, 5))
    ]
    assert sorted(collect_rows(scan.refused_files().drop("path"))) == [
        ("early.csv", 1, "future_release_date", "2023-07-01"),
        ("impossible.csv", 1, "bad_release_date", "2023-04-31"),
        ("lacking.csv", 1, "missing_column", "Facility ID|Facility Name"),
        (
            "zero bytes.csv",
            1,
            "missing_column",
            "|".join(sorted(QUALITY_FEED.headers.values())),
        ),
    ]


def test_files_with_same_name_are_parsed_independently(spark, tmp_path):
    columns = list(WEEKLY_FEED.headers)
    write_csv(tmp_path / "x" / "a.csv", WEEKLY_FEED, [weekly_row(city="X")], columns)
    write_csv(
        tmp_path / "y" / "a.csv", WEEKLY_FEED, [weekly_row(city="Y")], columns[::-1]
    )
    assert sorted(collect_rows(scan_weekly(spark, tmp_path).values(), "city")) == [
        ("X",),
        ("Y",),
    ]


def test_all_files_except_job_markers_are_read_or_rejected(spark, tmp_path):
    readable_files = ["a[1].csv", "_old/b{2}.csv", "week=3/c*.csv"]
    for name in [
        *readable_files,
        "_late.csv",
        ".late.csv",
        "_SUCCESS",
        "_temporary/0/d.csv",
    ]:
        write_csv(tmp_path / name, WEEKLY_FEED, [weekly_row()])

    for input_path in (tmp_path, tmp_path / "*"):
        assert dict(
            collect_rows(scan_weekly(spark, input_path).audit(), "file_name", "status")
        ) == {
            **dict.fromkeys(["a[1].csv", "b{2}.csv", "c*.csv"], "ok"),
            **dict.fromkeys(["_late.csv", ".late.csv"], "hidden_name"),
        }
    assert scan_weekly(spark, tmp_path / "a[1].csv").values().count() == 1


def test_empty_directory_yields_empty_audit(spark, tmp_path):
    assert collect_rows(scan_weekly(spark, tmp_path).audit()) == []


def test_file_listed_twice_is_read_once(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", WEEKLY_FEED, [weekly_row()])
    assert sorted(
        collect_rows(read_lines(spark, [path, tmp_path]).lines, "line_no")
    ) == [(1,), (2,)]


def test_file_cannot_have_two_release_dates(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", QUALITY_FEED, [quality_row()])
    with pytest.raises(ConflictingReleaseDateError, match="a.csv"):
        read_dated_lines(spark, {path: "2022-01-01", tmp_path: "2022-07-01"})


def reference_csv_fields(line: str) -> list[str] | None:
    """Split on unquoted commas and unescape each field; return None if any fails to round-trip."""
    raw_fields = [""]
    for char in line:
        if char == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += char
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field
        for field in raw_fields
    ]
    serialized = [
        format_csv_line([value], '"' in field)
        for value, field in zip(values, raw_fields)
    ]
    return values if serialized == raw_fields else None


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(9) for line in product('é,"', repeat=length)
    ]
    fields = transform(split_fields(col("line")), unescape)
    parsed_df = make_df(spark, [(line,) for line in lines], "line string").select(
        "line", fields
    )
    assert dict(collect_rows(parsed_df)) == {
        line: reference_csv_fields(line) for line in lines
    }

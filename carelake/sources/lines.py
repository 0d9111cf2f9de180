"""Read input text as numbered lines, either directly from files or from a table of lines."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from carelake.operators.keyed import first_per_key
from carelake.operators.skew import Lookup
from carelake.schema import QUALITY_FEED, WEEKLY_FEED, Feed
from carelake.sources.filesystem import HadoopFiles
from carelake.sources.scratch import materialize

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "file_no": pa.int32(),
        "given_date": pa.string(),
        "hidden": pa.bool_(),
    }
)


class ConflictingReleaseDateError(ValueError):
    """Raised when the same file is given two different release dates."""


class TextFiles(NamedTuple):
    """Text lines and their file metadata, which share the join key `file`."""

    # One row per line: `file`, `line_no` and `line_text`.
    lines: DataFrame
    # One row per file: `file`, `file_name`, `path` (null when read from a table), `file_no` (a
    # tiebreaker for files with the same name), `header_no` and `header` (the first line),
    # `given_date` (the unparsed release date) and `hidden` (true if Spark could not read the file).
    files: DataFrame


def read_lines(spark: SparkSession, paths: Iterable[str]) -> TextFiles:
    """Read lines from files, directories or glob patterns. A zero-byte file has an empty header.

    Files are deduplicated by path, so a file listed twice is read once, and files in different
    directories may share a name. Spark skips files whose names start with `_` or `.`; these are
    still listed, flagged as hidden.
    """
    list_files = HadoopFiles(spark).files_at
    return _read_text_files(
        spark, dict.fromkeys(file for path in paths for file in list_files(str(path)))
    )


def read_dated_lines(
    spark: SparkSession, release_dates: Mapping[str, str]
) -> TextFiles:
    """Like `read_lines`, but tag each file with the release date mapped to its path."""
    list_files = HadoopFiles(spark).files_at
    dated_paths = (
        (file, day)
        for path, day in release_dates.items()
        for file in list_files(str(path))
    )
    return _read_text_files(spark, resolve_release_dates(dated_paths))


def read_feed_lines(
    spark: SparkSession,
    weekly_paths: Sequence[str],
    quality_release_dates: Mapping[str, str] | None,
) -> dict[Feed, TextFiles]:
    """Read the lines of each feed that has input. Quality paths are mapped to their release dates."""
    lines_by_feed = {}
    if weekly_paths:
        lines_by_feed[WEEKLY_FEED] = read_lines(spark, weekly_paths)
    if quality_release_dates:
        lines_by_feed[QUALITY_FEED] = read_dated_lines(spark, quality_release_dates)
    return lines_by_feed


def resolve_release_dates(dated_paths: Iterable[tuple[str, object]]) -> dict[str, str]:
    release_dates: dict[str, str] = {}
    for path, day in dated_paths:
        if release_dates.setdefault(path, str(day)) != str(day):
            raise ConflictingReleaseDateError(
                f"{path} has two release dates: {release_dates[path]} and {day}"
            )
    return release_dates


def text_files_from_table(lines_df: DataFrame, dated: bool) -> TextFiles:
    """Build `TextFiles` from a table of `file_name`, `line_no`, `line_text` and, if dated, `release_date`.

    A file's header is its lowest-numbered line. Candidates are first filtered by an upper bound
    computed from the line numbers alone, which avoids sorting the text of all other lines.
    """
    min_line_no_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    candidates_df = lines_df.filter(
        col("line_no") <= min_line_no_df.select(F.max("line_no")).scalar()
    )
    files_df = first_per_key(candidates_df, ["file_name"], "line_no").selectExpr(
        "file_name AS file",
        "file_name",
        "string(NULL) AS path",
        "0 AS file_no",
        "line_no AS header_no",
        "line_text AS header",
        f"{'release_date' if dated else 'string(NULL)'} AS given_date",
        "false AS hidden",
    )
    return TextFiles(
        lines_df.selectExpr("file_name AS file", "line_no", "line_text"), files_df
    )


def _read_text_files(
    spark: SparkSession, release_dates: Mapping[str, str | None]
) -> TextFiles:
    """Read files in splits and number their lines using a running total of per-split line counts.

    Materializing to Parquet pins the split boundaries, which could change if the files were
    rescanned on a resized cluster. Headers are extracted in the same pass that counts the lines.
    """
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in release_dates
    ]
    text_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS line_id",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    header = expr("min_by(line_text, line_id) FILTER (WHERE split_start = 0) AS header")
    split_lookup = Lookup(
        lines_df.groupBy("file", "split_start")
        .agg(count("*").alias("lines"), F.max("line_id").alias("last_id"), header)
        .withColumn("shift", cumulative_lines - col("last_id")),
        "file",
        "split_start",
    )
    headers_df = split_lookup.rows.filter("split_start = 0").selectExpr(
        "file", "header", "url_decode(replace(file, '+', '%2B')) AS path"
    )
    files_df = (
        spark.createDataFrame(_build_file_listing(release_dates, text_df))
        .join(headers_df, "path", "left")
        .withColumns(
            {"file": coalesce("file", "path"), "header_no": lit(1).cast("long")}
        )
        .fillna({"header": ""})
    )
    numbered_df = split_lookup.attach_to(lines_df).selectExpr(
        "file", "line_id + shift AS line_no", "line_text"
    )
    return TextFiles(numbered_df, files_df)


def _build_file_listing(
    release_dates: Mapping[str, str | None], text_df: DataFrame
) -> pa.Table:
    readable_names = {unquote(_basename(url)) for url in text_df.inputFiles()}
    rows = (
        (
            path,
            _basename(path),
            file_no,
            release_dates[path],
            _basename(path) not in readable_names,
        )
        for file_no, path in enumerate(sorted(release_dates))
    )
    return pa.Table.from_pylist(
        [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows], _LISTING_SCHEMA
    )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]

"""Read CSV files with varying layouts, mapping columns by header name and tracking line numbers.

The scan operates on lines from `carelake.sources.lines`, so a single large file is split across
many tasks like any other input.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from carelake.functions import csv_line, parsing
from carelake.operators.projection import with_computed_once
from carelake.operators.skew import Lookup
from carelake.schema import Feed
from carelake.sources.lines import TextFiles
from carelake.sources.scratch import materialize

log = logging.getLogger(__name__)

FILE_STATUS_OK = "ok"
MALFORMED_LINE = "malformed_line"
FILE_REJECT_REASONS = (
    "hidden_name",
    "missing_column",
    "bad_release_date",
    "future_release_date",
)


@dataclass(frozen=True)
class CsvScan:
    """The input files of one feed, split into well-formed records and rejects to quarantine."""

    feed: Feed
    # One row per file: column positions, missing and extra columns, and `status`.
    files: DataFrame
    # One row per non-empty data line: file metadata, parsed `fields` and a `malformed` flag.
    data_lines: DataFrame
    # Data lines of accepted files as raw feed columns. For a line with invalid quoting or more
    # fields than its header, those columns are null and `detail` holds the original text.
    records: DataFrame

    def parsed_once(self) -> "CsvScan":
        """Materialize `records` in a new scan, so reading valid and malformed rows parses once."""
        return replace(self, records=materialize(self.records))

    def values(self) -> DataFrame:
        """Return the well-formed records, with missing fields as nulls."""
        valid_df = self.records.filter(isnull("detail")).drop(
            "detail", "path", "file_no"
        )
        return valid_df.withColumns(
            {name: parsing.present(name) for name in self.feed.headers}
        )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, with the same schema as `refused_files`."""
        reason = lit(MALFORMED_LINE).alias("reject_reason")
        malformed_df = self.records.filter(isnotnull("detail"))
        return malformed_df.select("file_name", "line_no", reason, "detail", "path")

    def refused_files(self) -> DataFrame:
        """Return each rejected file with its reason and details, such as missing columns or date."""
        detail = coalesce(
            when(col("hidden"), "a name must not start with _ or ."),
            nullif("missing_columns", lit("")),
            "given_date",
        )
        return self.files.filter(col("status") != FILE_STATUS_OK).select(
            "file_name",
            col("header_no").alias("line_no"),
            col("status").alias("reject_reason"),
            detail.alias("detail"),
            "path",
        )

    def set_aside(self, quarantine_dir: str) -> None:
        """Log rejected files, then write them and the malformed lines to a new `quarantine_dir`."""
        for (
            file_name,
            _,
            reason,
            detail,
            path,
        ) in self.refused_files().toLocalIterator():
            log.warning("refused %s (%s: %s)", path or file_name, reason, detail)
        self.refused_files().union(self.malformed_lines()).write.parquet(quarantine_dir)
        log.info(
            "what could not be read of the %s files is in %s",
            self.feed.name,
            quarantine_dir,
        )

    def audit(self) -> DataFrame:
        """Return header drift, line counts and status for every file, including rejected ones."""
        counts_df = self.data_lines.groupBy("file").agg(
            count("*").alias("data_lines"),
            count_if("malformed").alias("malformed_lines"),
        )
        return self.files.join(counts_df, "file", "left").select(
            "file_name",
            "missing_columns",
            "extra_columns",
            zeroifnull("data_lines").alias("data_lines"),
            zeroifnull("malformed_lines").alias("malformed_lines"),
            "status",
        )


def scan_csv(text_files: TextFiles, feed: Feed, today: date) -> CsvScan:
    """Parse each line using the header of its source file.

    Headers are broadcast, so lines are shuffled only if there are too many files to broadcast.
    """
    header_lookup = Lookup(_parse_file_headers(text_files.files, feed, today), "file")
    line_text = csv_line.strip_carriage_return(col("line_text"))
    data_lines_df = (
        header_lookup.attach_to(text_files.lines.withColumn("line_text", line_text))
        .filter("line_no > header_no AND line_text != ''")
        .transform(
            with_computed_once, "fields", csv_line.split_fields(col("line_text"))
        )
        .withColumn("malformed", expr("fields IS NULL OR size(fields) > width"))
    )
    return CsvScan(
        feed, header_lookup.rows, data_lines_df, _parse_records(data_lines_df, feed)
    )


def _parse_records(data_lines_df: DataFrame, feed: Feed) -> DataFrame:
    feed_columns = (
        csv_line.unescape(expr(f"get(fields, get(positions, {i}))")).alias(name)
        for i, name in enumerate(feed.headers)
    )
    return (
        data_lines_df.filter(col("status") == FILE_STATUS_OK)
        .withColumn("fields", expr("IF(malformed, NULL, fields)"))
        .transform(with_computed_once, "cells", struct(*feed_columns))
        .selectExpr(
            "file_name",
            "path",
            "file_no",
            "line_no",
            "IF(malformed, line_text, NULL) AS detail",
            *(["release_date"] if feed.dated else []),
            "cells.*",
        )
    )


def _parse_file_headers(files_df: DataFrame, feed: Feed, today: date) -> DataFrame:
    """Parse each file's header and set its status. A malformed header yields no columns."""
    header = csv_line.strip_bom(csv_line.strip_carriage_return(col("header")))
    header_names = coalesce(
        transform(csv_line.split_fields(header), csv_line.unescape), array()
    )
    required = lit(list(feed.headers.values()))
    positions = transform(
        required, lambda name: array_position("names", name).cast("int") - 1
    )
    status = (
        when(col("hidden"), "hidden_name")
        .when(col("missing_columns") != "", "missing_column")
        .when(isnotnull("given_date") & isnull("release_date"), "bad_release_date")
        .when(col("release_date") > today, "future_release_date")
        .otherwise(FILE_STATUS_OK)
    )
    return (
        files_df.withColumn("names", header_names)
        .select(
            *files_df.drop("header").columns,
            parsing.parse_release_date("given_date").alias("release_date"),
            size("names").alias("width"),
            positions.alias("positions"),
            _join_sorted_names(array_except(required, "names")).alias(
                "missing_columns"
            ),
            _join_sorted_names(array_except("names", required)).alias("extra_columns"),
        )
        .withColumn("status", status)
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), "|")

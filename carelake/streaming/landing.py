"""Read both feeds' CSV files from the landing directory, and stage stored files for replay.

weekly/2022-11-16-weekly.csv
quality/release_date=2022-11-01/2022-11-14-quality.csv
"""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, sha2, url_decode

from carelake.schema import FEEDS, QUALITY_FEED, Feed
from carelake.sources.filesystem import HadoopFiles
from carelake.sources.lines import TextFiles, read_feed_lines

_RELEASE_FOLDER_PATTERN = re.compile(r"/release_date=([^/]*)/")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class StagedFile(NamedTuple):
    """A file ready to be moved into the landing directory. Instances sort in arrival order."""

    name: str
    feed_no: int
    location: str
    # Target path, relative to the landing directory.
    destination: str


def stream_file_paths(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the `path` of each new file under the landing directory, without reading its content."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.option("recursiveFileLookup", True).load(landing).select("path")


def read_landed_files(
    spark: SparkSession, landing: str, paths: Iterable[str]
) -> dict[Feed, TextFiles]:
    """Read the lines of landed files, by feed. Files outside `quality` are treated as weekly.

    A quality file outside a release directory gets an empty release date, so it is later rejected.
    """
    root = HadoopFiles(spark).absolute(landing)
    weekly_paths = []
    release_dates_by_path = {}
    for path in paths:
        relative_path = path.removeprefix(root)
        if relative_path.startswith(f"/{QUALITY_FEED.name}/"):
            release_match = _RELEASE_FOLDER_PATTERN.search(relative_path)
            release_dates_by_path[path] = release_match[1] if release_match else ""
        else:
            weekly_paths.append(path)
    return read_feed_lines(spark, weekly_paths, release_dates_by_path)


def write_staged_files(
    files_by_feed: Mapping[Feed, TextFiles], staging_dir: str
) -> list[StagedFile]:
    """Rebuild files from their lines in a new staging directory and return them in arrival order.

    Each file is written by a single task. Destinations are percent-encoded to support any file name.
    """
    staged_files = []
    for feed, text_files in files_by_feed.items():
        fs = HadoopFiles(text_files.lines.sparkSession)
        feed_dir = f"{staging_dir}/{feed.name}"
        file_id = sha2("file", 256).alias("id")
        lines_df = text_files.lines.select(file_id, "line_no", "line_text").repartition(
            "id"
        )
        sorted_df = lines_df.sortWithinPartitions("id", "line_no").drop("line_no")
        sorted_df.write.partitionBy("id").text(feed_dir)
        for file in text_files.files.select(
            file_id, "file_name", "given_date"
        ).toLocalIterator():
            (location,) = fs.files_at(f"{feed_dir}/id={file.id}")
            release_dir = (
                f"release_date={quote(file.given_date, safe='')}/" if feed.dated else ""
            )
            destination = (
                f"{feed.name}/{release_dir}{_encode_file_name(file.file_name)}"
            )
            staged_files.append(
                StagedFile(file.file_name, FEEDS.index(feed), location, destination)
            )
    return sorted(staged_files)


def decode_file_names(text_files: TextFiles) -> TextFiles:
    """Restore the original file names that `write_staged_files` percent-encoded."""
    decoded_name = url_decode(regexp_replace("file_name", "^%$", ""))
    return text_files._replace(
        files=text_files.files.withColumn("file_name", decoded_name)
    )


def _encode_file_name(name: str) -> str:
    """Percent-encode a name, including underscores and a leading dot, which can hide it from Spark."""
    return re.sub(r"^\.", "%2E", quote(name, safe="").replace("_", "%5F")) or "%"

"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses the table if the job fails, and an interrupted append leaves
files that the next append may pick up. To avoid this, Spark writes each change to a new directory,
which is then committed by adding a small manifest that lists the active directories:

    logistics/write=3f9c.../collection_week=2022-10-28/part-....parquet
    logistics/_versions/000000002.json

Files are never modified or deleted, so a DataFrame keeps reading the version it was created from.
A table supports only one writer at a time.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from carelake.functions.dates import on_dates
from carelake.operators.slicing import collect_distinct_dates
from carelake.schema import Layout
from carelake.sources.filesystem import HadoopFiles, VersionLog

_WRITE_FOLDER_PREFIX = "write="


class DataFolder(NamedTuple):
    """A directory of Parquet files belonging to a table."""

    path: str
    # The partition value (date or bucket), if the folder is a single partition.
    part: str | None = None
    # For an unpartitioned folder, the dates or buckets superseded by later writes.
    replaced: Sequence[str] = ()


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[DataFolder] = ()
    # Dates that may have changed since the previous version; None means all dates.
    changed_dates: list[str] | None = None
    # For a derived table, the offset up to which the writer had processed its source.
    progress: int | None = None


class Table:
    """A versioned Parquet table stored at `path`."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._files = HadoopFiles(spark)
        self._versions = VersionLog(self._files, self.path)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version (latest by default). A nonexistent table is at version 0."""
        number = self._versions.newest() if number is None else number
        if number == 0:
            return TableVersion()
        manifest = self._versions.read(number)
        return TableVersion(
            **manifest
            | {"folders": [DataFolder(*folder) for folder in manifest["folders"]]}
        )

    def exists(self) -> bool:
        return self._versions.newest() > 0

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given version (latest by default). Date filters prune partitions."""
        version = version or self.version()
        return self._read_folders(self._schema_of(version), version.folders)

    def read_dates(
        self, dates: Iterable[date], version: TableVersion | None = None
    ) -> DataFrame:
        """Read only the given dates, without listing files in other partitions."""
        return self._read_parts(dates, version or self.version())

    def read_buckets(self, buckets: Iterable[object]) -> DataFrame:
        """Read only the given buckets."""
        return self._read_parts(buckets, self.version())

    def dates(self) -> set[date]:
        """Return the distinct dates in the table. Only unpartitioned folders need to be scanned."""
        version = self.version()
        schema = self._schema_of(version)
        dates = {
            date.fromisoformat(folder.part) for folder in version.folders if folder.part
        }
        if unpartitioned := [folder for folder in version.folders if not folder.part]:
            dates |= collect_distinct_dates(
                self._read_folders(schema, unpartitioned), self.layout.date_column
            )
        return dates

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._commit(self.version(), [])

    def start_from(self, parquet_path: str) -> None:
        """Register existing Parquet files as the table's data, without copying or modifying them."""
        self._conform(self.spark.read.parquet(parquet_path))
        self._commit(self.version(), [DataFolder(self._files.absolute(parquet_path))])

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written. Empty input commits no new version."""
        base, observation = self.version(), Observation()
        folders = self._write(df, observation)
        if row_count := observation.get["rows"]:
            changed_dates = (
                [folder.part for folder in folders] if self.layout.partitioned else None
            )
            self._commit(base, [*base.folders, *folders], changed_dates)
        return row_count

    def replace(self, df: DataFrame, progress: int | None = None) -> None:
        """Overwrite the whole table. `df` may be derived from the table itself."""
        base = self.version()
        self._commit(base, self._write(df), progress=progress)

    def replace_dates(
        self, df: DataFrame, dates: Iterable[date], progress: int | None = None
    ) -> None:
        """Overwrite the given dates with `df`, leaving other dates unchanged."""
        base = self.version()
        partitions = set(map(str, dates))
        self._commit(
            base,
            _exclude_partitions(base.folders, partitions) + self._write(df),
            sorted(partitions),
            progress,
        )

    def replace_buckets(self, df: DataFrame, buckets: Iterable[object]) -> None:
        """Atomically clear the given buckets and append `df`, whose rows may be in any bucket."""
        base = self.version()
        self._commit(
            base,
            _exclude_partitions(base.folders, set(map(str, buckets))) + self._write(df),
        )

    def compact(self) -> None:
        """Rewrite only the partitions that are fragmented across multiple folders."""
        base = self.version()
        folder_counts = Counter(folder.part for folder in base.folders)
        unchanged = [
            folder for folder in base.folders if folder_counts[folder.part] == 1
        ]
        fragmented = [
            folder for folder in base.folders if folder_counts[folder.part] > 1
        ]
        if fragmented:
            compacted = self._write(
                self._read_folders(self._schema_of(base), fragmented)
            )
            self._commit(base, unchanged + compacted, [], base.progress)

    def dates_changed(self, from_version: int, to_version: int) -> set[date] | None:
        """Return the dates that may differ between two versions; None means all dates."""
        changes = [
            self.version(number).changed_dates
            for number in range(from_version + 1, to_version + 1)
        ]
        if None in changes:
            return None
        return {date.fromisoformat(day) for dates in changes for day in dates}

    def appended_since(self, base: TableVersion) -> TableVersion:
        """Return the latest version without the folders in `base`, for incremental reads.

        Partitions rewritten since `base` count as appended.
        """
        latest = self.version()
        base_paths = {folder.path for folder in base.folders}
        new_folders = [
            folder for folder in latest.folders if folder.path not in base_paths
        ]
        return TableVersion(latest.number, latest.schema, new_folders)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and failed writes, for a retention job.

        An in-progress write is indistinguishable from a failed one, so call this between writes.
        """
        active_paths = {folder.path for folder in self.version().folders}
        write_dirs = (
            name
            for name in self._files.names_in(self.path)
            if name.startswith(_WRITE_FOLDER_PREFIX)
        )
        all_paths = (
            folder.path
            for write_dir in write_dirs
            for folder in self._folders_of(write_dir)
        )
        return sorted(
            f"{self.path}/{path}" for path in all_paths if path not in active_paths
        )

    def _write(
        self, df: DataFrame, observation: Observation | None = None
    ) -> list[DataFolder]:
        """Write new folders, rebalancing to coalesce small partitions and split large ones."""
        write_dir = f"{_WRITE_FOLDER_PREFIX}{uuid4()}"
        df = self._conform(df)
        partition_columns = [self.layout.date_column] if self.layout.partitioned else []
        if self.layout.bucket:
            df = df.withColumn("bucket", expr(self.layout.bucket))
            partition_columns = ["bucket"]
        df = df.hint("rebalance", *partition_columns)
        if observation:
            df = df.observe(observation, count("*").alias("rows"))
        df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{write_dir}")
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[DataFolder]:
        if not (self.layout.partitioned or self.layout.bucket):
            return [DataFolder(write_dir)]
        names = sorted(
            name
            for name in self._files.names_in(f"{self.path}/{write_dir}")
            if "=" in name
        )
        return [
            DataFolder(f"{write_dir}/{name}", part=name.partition("=")[2])
            for name in names
        ]

    def _commit(
        self,
        base: TableVersion,
        folders: list[DataFolder],
        changed_dates: list[str] | None = None,
        progress: int | None = None,
    ) -> None:
        """Commit the version after `base`, failing if another writer has already committed it."""
        schema = self.layout.schema.jsonValue()
        version = TableVersion(
            base.number + 1, schema, folders, changed_dates, progress
        )
        self._versions.add(version.number, asdict(version))

    def _conform(self, df: DataFrame) -> DataFrame:
        actual_types = {column.name: column.dataType for column in df.schema}
        mismatches = [
            c.simpleString()
            for c in self.layout.schema
            if actual_types.get(c.name) != c.dataType
        ]
        if mismatches:
            raise ValueError(
                f"rows for {self.layout.name} lack {', '.join(mismatches)}"
            )
        return df.select(self.layout.columns)

    def _schema_of(self, version: TableVersion) -> StructType:
        if version.number == 0:
            raise FileNotFoundError(f"no table at {self.path}; create it first")
        return StructType.fromJson(version.schema)

    def _read_parts(
        self, partitions: Iterable[object], version: TableVersion
    ) -> DataFrame:
        partitions = set(map(str, partitions))
        folders = [
            folder
            for folder in version.folders
            if not folder.part or folder.part in partitions
        ]
        return self._read_folders(self._schema_of(version), folders).filter(
            self._is_in(partitions)
        )

    def _read_folders(
        self, schema: StructType, folders: Sequence[DataFolder]
    ) -> DataFrame:
        """Read the folders, using one scan per group with the same read options and filter."""
        scan_groups = defaultdict(list)
        for folder in folders:
            is_managed = folder.path.startswith(_WRITE_FOLDER_PREFIX)
            location = f"{self.path}/{folder.path}" if is_managed else folder.path
            scan_groups[
                is_managed and self.layout.partitioned, tuple(folder.replaced)
            ].append(location)
        scans = []
        for (is_date_partitioned, replaced), locations in scan_groups.items():
            options = {"basePath": self.path} if is_date_partitioned else {}
            df = self.spark.read.schema(schema).options(**options).parquet(*locations)
            if replaced:
                df = df.filter(~self._is_in(replaced))
            scans.append(df.select(schema.fieldNames()))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, schema)
        )

    def _is_in(self, partitions: Iterable[str]) -> Column:
        if self.layout.bucket:
            return expr(f"string({self.layout.bucket})").isin(sorted(partitions))
        return on_dates(self.layout.date_column, partitions)


def _exclude_partitions(
    folders: Sequence[DataFolder], partitions: set[str]
) -> list[DataFolder]:
    return [
        (
            folder
            if folder.part
            else DataFolder(
                folder.path, None, sorted(partitions.union(folder.replaced))
            )
        )
        for folder in folders
        if folder.part not in partitions
    ]


def collect_buckets(df: DataFrame, layout: Layout) -> list[object]:
    """Return the distinct bucket values of `df` under the given layout."""
    return df.selectExpr(f"collect_set({layout.bucket})").first()[0]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst can recognize as an empty relation."""
    null_columns = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    )
    return spark.range(1).selectExpr(*null_columns).limit(0)

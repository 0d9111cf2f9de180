"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Auxiliary files left by writers: commit markers, checksums and in-progress output.
_NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(started|committed)_.*|\..*\.crc|.*\._COPYING_"
)


class HadoopFiles:
    """Small-file access using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        fs, path = self._locate(directory)
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def files_at(self, location: str) -> list[str]:
        """Recursively expand a file, directory or glob pattern into fully qualified file paths."""
        fs, path = self._locate(location)

        def iter_data_files(statuses) -> Iterator[str]:
            for status in statuses:
                if not _NON_DATA_FILE_PATTERN.fullmatch(status.getPath().getName()):
                    yield from walk(status)

        def walk(status) -> Iterator[str]:
            if status.isDirectory():
                yield from iter_data_files(fs.listStatus(status.getPath()))
            else:
                yield status.getPath().toString()

        if fs.exists(path):
            return list(walk(fs.getFileStatus(path)))
        if matches := fs.globStatus(path):
            return list(iter_data_files(matches))
        raise FileNotFoundError(f"nothing is at {location}")

    def unreadable_in(self, directory: str) -> Iterator[str]:
        """Yield the empty and hidden files under a directory, which Spark's readers skip."""
        fs, path = self._locate(directory)
        for status in fs.listStatus(path):
            location = status.getPath().toString()
            name = location.rpartition("/")[2]
            if _NON_DATA_FILE_PATTERN.fullmatch(name):
                continue
            if status.isDirectory():
                yield from self.unreadable_in(location)
            elif name.startswith(("_", ".")) or not status.getLen():
                yield location

    def absolute(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def read_text(self, file_path: str) -> str:
        fs, path = self._locate(file_path)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, file_path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{file_path}.{uuid4().hex}.draft"
        fs, path = self._locate(temp_path)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, file_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        fs, path = self._locate(target)
        if fs.exists(path):
            raise FileExistsError(target)
        if not fs.exists(path.getParent()):
            fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` and delete only that directory on exit."""
        temp_dir = f"{parent}/staging-{uuid4().hex}"
        fs, path = self._locate(temp_dir)
        fs.mkdirs(path)
        try:
            yield temp_dir
        finally:
            fs.delete(path, True)

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path


class VersionLog:
    """A log of versioned JSON entries under `<base_dir>/_versions`. The highest version is current."""

    def __init__(self, files: HadoopFiles, base_dir: str):
        self._files = files
        self._folder = f"{base_dir}/_versions"
        self._known = 0

    def newest(self) -> int:
        """Return the latest version, or 0 if the log is empty.

        Once a version is cached, later calls probe for newer ones instead of listing the directory.
        """
        if not self._known:
            log_files = (
                name
                for name in self._files.names_in(self._folder)
                if name.endswith(".json")
            )
            self._known = max(
                (int(name.removesuffix(".json")) for name in log_files), default=0
            )
        version = self._known
        while self._files.exists(self._file(version + 1)):
            version += 1
        self._known = version
        return version

    def read(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._file(version)))

    def add(self, version: int, entry: dict) -> None:
        """Commit a new version. Fails if another writer has already committed that version."""
        self._files.create_text(self._file(version), json.dumps(entry))

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:09d}.json"

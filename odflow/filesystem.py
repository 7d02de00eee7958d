"""File listing and renaming on any filesystem Spark is configured for (local, HDFS, S3, ...).

This module only handles metadata. Rows are always read and written by Spark's executors.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Files that a run replaces or removes are archived in this subfolder, which Spark's readers skip.
SUPERSEDED = "_superseded"


def _new_superseded_dir() -> str:
    return f"{SUPERSEDED}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"


class Folder:
    """A folder on a Hadoop filesystem, which need not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._adopted: set[str] = set()
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._new_path(self.path).getFileSystem(hadoop_conf)
        self._is_local = self._storage.getUri().getScheme() == "file"
        if self._is_local:
            # Use the raw filesystem so renames do not also move hidden checksum files.
            self._storage = self._storage.getRawFileSystem()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._new_path(self / name)

    def location(self) -> str:
        """Return the folder's normalised, fully qualified URI."""
        return self._storage.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether `name` (by default, the folder itself) exists."""
        return self._storage.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        """Create the subfolder `name` (by default, the folder itself) if it does not exist."""
        self._storage.mkdirs(self._locate(name))

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return (
            self._storage.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or []
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def holds_data(self, name: str) -> bool:
        """Return whether the subfolder contains any non-hidden entries that Spark would read."""
        return len(self._matches(f"{name}/[^_.]*")) > 0

    def version(self, name: str) -> tuple[int, int, int] | None:
        """Return (mtime, size in bytes, file count) for change detection, or None if missing."""
        path = self._locate(name)
        if not self._storage.exists(path):
            return None
        summary = self._storage.getContentSummary(path)
        mtime = self._storage.getFileStatus(path).getModificationTime()
        return mtime, summary.getLength(), summary.getFileCount()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._storage.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing rather than overwriting an existing destination."""
        self._check_encodable(new_name)
        destination = self._locate(new_name)
        if self._storage.exists(destination):
            raise FileExistsError(f"{self / new_name} is in the way")
        if "/" in new_name:
            self._storage.mkdirs(destination.getParent())
        if not self._storage.rename(self._locate(name), destination):
            raise OSError(f"{self / name} could not be renamed to {new_name}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Apply all the renames, rolling back the completed ones if any fails."""
        completed = []
        try:
            for name, new_name in moves:
                self.move(name, new_name)
                completed.append((name, new_name))
        except BaseException:
            for name, new_name in reversed(completed):
                self.move(new_name, name)
            raise

    def setting_aside(self, names: Iterable[str]) -> list[tuple[str, str]]:
        """Return renames that permanently archive `names` in `SUPERSEDED`, skipping non-files."""
        archive_dir = _new_superseded_dir()
        files = (name for name in names if self._storage.isFile(self._locate(name)))
        return [(name, f"{archive_dir}/{name}.old") for name in files]

    def retire(self, name: str) -> None:
        """Delete a subfolder if this instance created it with `adopt`; otherwise archive it."""
        if name in self._adopted:
            self._adopted.remove(name)
            self._storage.delete(self._locate(name), True)
        elif self.exists(name):
            self.move(name, f"{_new_superseded_dir()}/{name}")

    def adopt(self, staged_name: str, name: str) -> None:
        """Move a subfolder of a `staging` folder to `name` and mark it as owned by this instance."""
        self.move(staged_name, name)
        self._adopted.add(name)

    @cached_property
    def _local_encoding(self) -> str:
        return self._jvm.java.lang.System.getProperty("sun.jnu.encoding").upper()

    def _check_encodable(self, name: str) -> None:
        if self._is_local and not name.isascii() and self._local_encoding != "UTF-8":
            raise RuntimeError(
                f"writing {name!r} needs a UTF-8 locale, such as C.UTF-8"
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new staging subfolder, hidden from readers and deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._storage.delete(self._locate(name), True)

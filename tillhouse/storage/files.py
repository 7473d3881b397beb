"""File operations missing from the DataFrame API. They use Hadoop, so they work on any file system Spark reads."""

import time
from collections.abc import Iterable
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path`, `length` and `modified` (epoch microseconds) of a data file, or of all those under a folder."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )


def listing_digest(modified_until: int | None = None) -> Column:
    """Return an aggregate hash of `list_files` output that changes when a file is added, removed or modified.

    If `modified_until` is set, only files modified at or before that time are included.
    """
    file_hash = F.xxhash64("path", "length", "modified")
    return F.bit_xor(
        file_hash
        if modified_until is None
        else F.when(F.col("modified") <= modified_until, file_hash)
    )


class Files:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so that it resolves the same way on every machine."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        return [status.getPath().getName() for status in self._sorted_listing(folder)]

    def last_name(self, folder: str) -> str | None:
        """Return the name that sorts last in a folder, without fetching the others from the JVM."""
        statuses = self._sorted_listing(folder)
        return statuses[-1].getPath().getName() if statuses else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, staging_folder: str) -> None:
        """Create a new file atomically by writing it to `staging_folder` and renaming it."""
        staging_path = f"{staging_folder}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting an existing target."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise FileExistsError(target)

    def _sorted_listing(self, folder: str):
        return self._fs.globStatus(self._path(f"{folder}/*")) or []


class TemporaryFolder(Files):
    """A uniquely named temporary folder created under `parent`.

    Hadoop deletes it when the application ends. When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._made = self._path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)


class ReleasedFileTracker(Files):
    """Tracks the paths that tables have written and later released, and deletes only those.

    Pre-existing files are never recorded, so a misconfigured location cannot cause unrelated data to be deleted.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._made: set[str] = set()
        self._released_at: dict[str, float] = {}

    def record(self, paths: Iterable[str]) -> None:
        self._made.update(paths)

    def release(self, paths: Iterable[str]) -> None:
        for path in self._made.intersection(paths):
            self._made.remove(path)
            self._released_at[path] = time.monotonic()

    def free(self, grace: timedelta) -> dict[str, int]:
        """Delete paths released at least `grace` ago and return the bytes freed per path.

        The grace period gives active readers time to finish.
        """
        expired = [
            path
            for path, ts in self._released_at.copy().items()
            if time.monotonic() - ts >= grace.total_seconds()
        ]
        freed_bytes = {}
        for path in expired:
            if self._fs.exists(self._path(path)):
                freed_bytes[path] = self.size(path)
                self._fs.delete(self._path(path), True)
            del self._released_at[path]
        return freed_bytes

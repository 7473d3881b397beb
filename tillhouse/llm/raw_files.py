"""File I/O for formats without a Spark data source. Spark lists and splits the files; tasks read and write the bytes.

Tasks open files through Arrow, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage.files import Files

BUFFER_BYTES = 1 << 20


def plan_byte_ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Split the files at `path` into byte ranges (`path`, `file_bytes`, `start`, `end`), skipping empty files.

    Creates roughly one partition per `range_bytes`, so large files are split across tasks and small ones are combined.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")
    )
    ranges = files.select(
        "path", F.col("length").alias("file_bytes"), F.explode(starts).alias("start")
    )
    ranges = ranges.withColumn(
        "end", F.least(F.col("start") + range_bytes, "file_bytes")
    )
    num_ranges, total_bytes = ranges.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start"))
    ).first()
    partitions_by_size = math.ceil((total_bytes or 0) / max(range_bytes, BUFFER_BYTES))
    return ranges.repartition(
        max(
            1,
            partitions_by_size,
            min(num_ranges, spark.sparkContext.defaultParallelism),
        )
    )


def open_for_reading(path: str) -> io.BufferedReader:
    file_system, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(fs_path), BUFFER_BYTES)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified path. Fail if it is not empty, to avoid mixing old and new files."""
    files = Files(spark, folder)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    file_system, fs_path = _resolve_filesystem(
        qualified_path := files.qualified(folder)
    )
    file_system.create_dir(fs_path)
    return qualified_path


def task_file_name(suffix: str) -> str:
    """Return a file name that is stable across task attempts, so a retry overwrites a lost executor's output."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def published_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically: use a temporary name that Spark's file listing ignores, then rename on success."""
    file_system, fs_path = _resolve_filesystem(folder)
    temp_path = f"{fs_path}/_draft-{uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{fs_path}/{name}")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path to an Arrow filesystem and path. Hadoop paths are not URL-encoded and use `s3a` for S3."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )

"""Hadoop file system utilities and scratch storage that survives executor loss."""

import atexit
import functools
import posixpath
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airwarden.session import is_local


class Location:
    """A Hadoop path wrapper for file operations that DataFrame readers and writers do not support."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Hadoop's default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def version(self) -> str:
        """Return a fingerprint of the file's size and modification time, for detecting rewrites."""
        status = self._file_system.getFileStatus(self._hadoop_path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on randomly named directories that the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._hadoop_path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write."""
        temp_file = Location(
            self.spark,
            posixpath.join(posixpath.dirname(self.path), f"_{uuid.uuid4().hex}.draft"),
        )
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names."""
    return posixpath.join(_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="airwarden-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def read_parquet_folder(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a job's Parquet output directory, which may be empty or not yet exist."""
    Location(spark, path).make_folder()
    return spark.read.schema(schema).parquet(path)


class Scratch:
    """Context manager that materializes intermediate results and deletes them on exit.

    DataFrames used after the ``with`` block must not depend on these results.
    """

    def __init__(self) -> None:
        self._copies: list[Location] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._free(keep=0)

    def materialize(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        location = Location(spark, new_scratch_path(spark, "step"))
        self._copies.append(location)
        df.write.parquet(location.path)
        return spark.read.schema(df.schema).parquet(location.path)

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete all earlier results."""
        state_df = self.materialize(df)
        self._free(keep=1)
        return state_df

    def _free(self, keep: int) -> None:
        while len(self._copies) > keep:
            self._copies.pop(0).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse."""
    return Scratch().materialize(df)

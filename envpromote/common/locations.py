"""File operations on any Hadoop-compatible file system. Existing paths are never overwritten."""

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from envpromote.errors import ConflictError

# Lets a `write_apart` task keep both output files open. Spark falls back to sorting at this limit.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_UNSAFE_PATH_CHARS = re.compile(r"\A[_.]|[^A-Za-z0-9_.-]")


def escape_path_segment(text: str) -> str:
    """Escape special path and glob characters so that `text` is safe as a single path segment."""
    return _UNSAFE_PATH_CHARS.sub(lambda match: f"~{match[0].encode().hex()}~", text)


@dataclass(frozen=True)
class Location:
    """A path bound to the SparkSession used to read and write it."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def fresh(self, prefix: str) -> "Location":
        """Return a child location that is unique across runs and attempts."""
        return self / f"{escape_path_segment(prefix)}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` to this path as a new Parquet table and read it back."""
        df.write.parquet(self.path)
        return self.read(df.schema)

    def write_apart(
        self, df: DataFrame, flag_col: str, flagged_dir: "Location"
    ) -> DataFrame:
        """Like `write`, but route rows where `flag_col` is true to `flagged_dir` in the same pass.

        The flag column must not contain nulls and is dropped from both outputs.
        """
        temp_dir = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        df.write.partitionBy(flag_col).parquet(temp_dir.path)
        empty_df = df.drop(flag_col).limit(0)
        for partition, destination in (
            (temp_dir / f"{flag_col}=true", flagged_dir),
            (temp_dir / f"{flag_col}=false", self),
        ):
            if partition.exists():
                partition.move_to(destination)
            else:
                destination.write(empty_df)
        temp_dir.remove()
        return self.read(empty_df.schema)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path, inferring the schema if none is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on directories created by this application."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but defer deletion until the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def size(self) -> tuple[int, int]:
        """Return the number of data files in this directory and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._file_system.getContentSummary(self._hadoop_path)
        marker_count = int((self / "_SUCCESS").exists())
        return summary.getFileCount() - marker_count, summary.getLength()

    def move_to(self, destination: "Location") -> None:
        """Rename this file or directory; raise `ConflictError` if the destination exists."""
        new_path = destination._hadoop_path
        self._file_system.mkdirs(new_path.getParent())
        if destination.exists() or not self._file_system.rename(
            self._hadoop_path, new_path
        ):
            raise ConflictError(f"{destination.path} already exists")

    def create_json(self, document: Any) -> None:
        """Create a JSON file at this path; raise `ConflictError` if it already exists.

        The file is written to a temporary path and renamed, so readers never see a partial write.
        """
        if self.exists():
            raise ConflictError(f"{self.path} already exists")
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except ConflictError:
            self._file_system.delete(temp_file._hadoop_path, False)
            raise

    def read_json(self) -> Any:
        """Read and parse the JSON file at this path."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

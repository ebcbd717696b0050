"""Binary file I/O for tasks, on a file system shared by all executors.

File names and contents depend only on a task's input, and each file is committed by a rename once
fully written, so task retries are idempotent. The `_manifest` table, which Spark commits last,
lists the files in a completed directory.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wardline.files import StoragePath

_BUFFER_BYTES = 1024 * 1024


@dataclass(frozen=True)
class SharedFolder:
    """A directory with a fully qualified `uri`, so Spark and tasks resolve the same file system."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        return cls(StoragePath(spark, str(path)).qualified())

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> Self:
        """Create the directory, raising `FileExistsError` if it exists and is not empty."""
        location = StoragePath(spark, str(path))
        if location.children():
            raise FileExistsError(f"{path} is not empty")
        location.make_folder()
        return cls(location.qualified())

    def write_manifest(self, manifest: DataFrame) -> DataFrame:
        manifest.write.parquet(f"{self.uri}/_manifest/files")
        return self.read_manifest(manifest.sparkSession)

    def read_manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.uri}/_manifest/files")

    @contextmanager
    def created(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is renamed to `name` only on success."""
        filesystem, path = self._for_arrow()
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
        filesystem.move(temp_path, f"{path}/{name}")

    def opened(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._for_arrow()
        return filesystem.open_input_file(f"{path}/{name}")

    def _for_arrow(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))

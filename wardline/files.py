"""Read and write small control files through the Hadoop FileSystem API."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        self.create(json.dumps(value).encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self._path.toString()}")

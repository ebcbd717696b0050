"""Helpers for running Python code on executors over size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.session import new_workspace_path

_LIBRARY_ARCHIVE = "wardline-tasks.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use about 20 times as much memory as the input text.
_BATCH_BYTES = 2 * 1024 * 1024
# Spark rejects a second file with the same name, so only one thread may ship the library at a time.
_SHIP_LIBRARY_LOCK = threading.Lock()


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each Arrow batch of `df` and flatten the resulting batches."""
    return map_partitions(
        df,
        lambda batches: (output for batch in batches for output in transform(batch)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each partition's iterator of Arrow batches."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: transform(batches), schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `function` in an Arrow UDF that is evaluated once even if its result is reused."""
    _prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    # Mark as nondeterministic, or the optimizer copies the call into every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Return a string column's values as UTF-8 bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def text_slices(column: pa.Array, size_bytes: int) -> list[pa.Array]:
    """Split a string column into slices, each under `size_bytes` excluding its last value."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size_bytes)) + 1
    return [
        column[start:stop]
        for start, stop in pairwise([0, *splits.tolist(), len(column)])
    ]


def _prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    with _SHIP_LIBRARY_LOCK:
        if not any(
            name.endswith(_LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files("wardline"), "wardline"):
            archive.writestr(name, source)
    path = f"{new_workspace_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    StoragePath(spark, path).create(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()

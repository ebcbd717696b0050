"""Parquet tables with atomic multi-table commits, applied exactly once per delivery.

Each write goes to a new folder, `<root>/<table>/segment=<name>`, and becomes visible only when a
small commit file under `<root>/_commits` references it. This keeps tables readable after a failed
write, makes multi-table updates atomic and allows replayed deliveries to be detected.
Files are never overwritten or deleted. A store supports only one writer at a time.
"""

import copy
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.files import StoragePath
from wardline.operators.pruning import may_match
from wardline.operators.skew import Lookup
from wardline.schema import parse_column_types
from wardline.session import run_concurrently

# Number of same-level segments that are compacted into one segment at the next level.
SEGMENTS_PER_LEVEL = 16
# Append-only tables don't benefit from further compaction once their files are large.
_TOP_APPEND_LEVEL = 2
# Streams commit every few seconds, so group commit files into folders for bulk cleanup.
COMMITS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Setting `merge` enables upserts; it must reduce any subset of rows to one row per key. Appended
    rows are merged on read and during compaction, so write cost scales with the size of the
    change. Files are sorted by `sort_by`, so filters on that column skip most Parquet pages.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    sort_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(parse_column_types(self.schema))


class Delivery(NamedTuple):
    """Identifies an input batch. For an `in_order` source, only the latest number is tracked."""

    source: str
    number: int = 0
    in_order: bool = False

    @property
    def key(self) -> str:
        return self.source if self.in_order else f"{self.source} #{self.number}"


class TableStore:
    """The tables under `root`, as of the latest commit or an earlier `version`."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version() if version is None else version
        self._state = {"segments": {}, "deliveries": {}, "marks": {}}
        if self.version:
            self._state = self._commit_file(self.version).read_json()

    def has_applied(self, delivery: Delivery) -> bool:
        return delivery.number <= self._state["deliveries"].get(delivery.key, -1)

    def has_table(self, table: Table) -> bool:
        return table.name in self._state["segments"]

    def mark(self, name: str) -> int | None:
        """Return the last committed value of a named marker, such as a job's progress."""
        return self._state["marks"].get(name)

    def read(self, table: Table, keys: Lookup | None = None) -> DataFrame:
        """Read the table's committed rows, optionally filtered to the given distinct `keys`."""
        return self._read_segments(
            table, self._state["segments"].get(table.name, []), keys
        )

    def read_since(self, table: Table, version: int) -> DataFrame:
        """Read rows committed after `version`. The table must have a `version` column."""
        segments = self._state["segments"].get(table.name, [])
        recent = [
            segment
            for segment in segments
            if parse_segment_version(segment[0]) > version
        ]
        return self._read_segments(table, recent).where(F.col("version") > version)

    def commit(
        self,
        delivery: Delivery | None = None,
        *,
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> bool:
        """Atomically append to the tables in `add` and replace the tables in `replace`.

        Input for a table with a `merge` function must have one row per key. Returns False without
        writing anything if `delivery` has already been applied.
        """
        if delivery and self.has_applied(delivery):
            return False
        add, replace = add or {}, replace or {}
        changes = {**add, **replace}
        writes = [
            partial(self._write_segment, table, rows) for table, rows in changes.items()
        ]
        state = copy.deepcopy(self._state)
        for table, name in zip(changes, run_concurrently(self.spark, writes)):
            retained_segments = (
                [] if table in replace else state["segments"].get(table.name, [])
            )
            state["segments"][table.name] = self._compact(
                table, [*retained_segments, [name, 0]]
            )
        state["marks"].update(marks or {})
        if delivery:
            state["deliveries"][delivery.key] = delivery.number
        self._commit_file(self.version + 1).create_json(state)
        self._state, self.version = state, self.version + 1
        return True

    def unused_folders(self) -> list[str]:
        """List old commit folders and superseded or orphaned segments for manual cleanup."""
        old_commit_folders = [
            f"{self.root}/_commits/{folder}"
            for folder in self._commit_folders()
            if int(folder) < self.version // COMMITS_PER_FOLDER
        ]
        return old_commit_folders + [
            f"{self.root}/{table}/{folder}"
            for table, segments in self._state["segments"].items()
            for folder in StoragePath(self.spark, f"{self.root}/{table}").children()
            if folder not in dict(segments)
            and parse_segment_version(folder) <= self.version
        ]

    def _read_segments(
        self, table: Table, segments: list[list], keys: Lookup | None = None
    ) -> DataFrame:
        if not segments:
            null_row = F.lit(None).cast(f"struct<{table.schema}>").alias("row")
            return self.spark.range(0).select(null_row).select("row.*").limit(0)
        folder = f"{self.root}/{table.name}"
        rows = (
            self.spark.read.schema(table.schema)
            .option("basePath", folder)
            .parquet(*[f"{folder}/{name}" for name, _ in segments])
            .select(*table.columns)
        )
        if keys:
            rows = rows.where(
                may_match(keys.table, table.sort_by or keys.table.columns[0])
            )
            rows = keys.attach(rows, keys.table.columns).select(*table.columns)
        return table.merge(rows) if table.merge and len(segments) > 1 else rows

    def _write_segment(self, table: Table, rows: DataFrame) -> str:
        name = f"segment={self.version + 1}_{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{name}"
        if table.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [table.partition_by, table.sort_by])
            )
        rows.select(*table.columns).write.parquet(path, partitionBy=table.partition_by)
        return name

    def _compact(self, table: Table, segments: list[list]) -> list[list]:
        """Run tiered compaction to keep segment count and write amplification logarithmic."""
        while len(segments) >= SEGMENTS_PER_LEVEL:
            older = segments[:-SEGMENTS_PER_LEVEL]
            newest = segments[-SEGMENTS_PER_LEVEL:]
            level = newest[0][1]
            if level != newest[-1][1] or (
                not table.merge and level >= _TOP_APPEND_LEVEL
            ):
                break
            partition_cols = [table.partition_by] if table.partition_by else []
            rows = self._read_segments(table, newest).hint("rebalance", *partition_cols)
            segments = [*older, [self._write_segment(table, rows), level + 1]]
        return segments

    def _commit_file(self, version: int) -> StoragePath:
        folder = f"{self.root}/_commits/{version // COMMITS_PER_FOLDER:09d}"
        return StoragePath(self.spark, f"{folder}/{version:012d}.json")

    def _commit_folders(self) -> list[str]:
        return StoragePath(self.spark, f"{self.root}/_commits").children()

    def _latest_version(self) -> int:
        """Find the latest version by probing the newest commit folder; versions are contiguous."""
        newest_folder = max(map(int, self._commit_folders()), default=0)
        version = max(newest_folder * COMMITS_PER_FOLDER - 1, 0)
        step = 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def parse_segment_version(segment: str) -> int:
    return int(segment.removeprefix("segment=").partition("_")[0])

"""Build and read an index of the captures in a folder of WARC archives, sorted by URL key and time.

The index is built with an external merge sort. Each archive is read once, and its captures are
stored as sorted runs of bounded length. All runs are range-partitioned on the same bounds, and one
task per range merges its slices into a CDXJ file using a loser tree. Read in file name order, the
output is globally sorted. Range bounds are full index lines, so a skewed URL (e.g. one with a
third of all captures) is spread across many files.

The manifest has one row per file: `file`, `first_key`, `last_key`, `n_captures`, `start` (the
number of captures in earlier files) and `carried` (how many of those share this file's first key).
"""

import io
import json
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.corpus import get_shuffle_partitions, store
from wardline.llm.loser_tree import merge_runs
from wardline.llm.shared_files import SharedFolder
from wardline.llm.tasks import map_batches
from wardline.llm.warc_records import Capture, Record, read_records

_SAMPLES_PER_FILE = 32
_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 1024 * 1024
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?([/?][^#]*)?(?:#.*)?"
)
_DETAILS_SCHEMA = (
    "url string, type string, digest string, size bigint, page_id bigint, refers_to bigint, "
    "filename string, offset bigint, length bigint"
)


def url_key(url: str | None) -> str:
    """Return a SURT-style key: `http://www.Example.org/a?y&x#z` becomes `org,example)/a?x&y`."""
    target = Capture(None, url, "").target.lower()
    if not (url_match := _URL_PATTERN.fullmatch(target)):
        return target
    host, port, path_and_query = url_match.groups(default="")
    path, _, query = path_and_query.partition("?")
    key = ",".join(reversed(host.removeprefix("www.").split(".")))
    key += "" if port in ("", "80", "443") else f":{port}"
    return f"{key}){path or '/'}" + (query and "?" + "&".join(sorted(query.split("&"))))


def build_capture_index(
    spark: SparkSession,
    archive_folder: str,
    index_folder: str,
    run_captures: int = 50_000,
    file_captures: int = 250_000,
) -> DataFrame:
    """Index the archives listed by `write_archives` into a new folder and return its manifest.

    Each task sorts `run_captures` captures at a time or merges about `file_captures`. Ties on key
    and time are broken by the rest of the index line. Empty input produces an index with no files.
    """
    source = SharedFolder.at(spark, archive_folder)
    target = SharedFolder.new(spark, index_folder)
    archives = source.read_manifest(spark)
    n_archives, n_captures = archives.selectExpr(
        "count(*)", "coalesce(sum(n_records), 0)"
    ).first()
    runs = store(
        map_batches(
            archives.select("file").repartition(max(n_archives, 1)),
            partial(_build_sorted_runs, source, run_captures),
            "lines array<binary>",
        )
    )
    n_files = max(
        ceil(n_captures / file_captures),
        min(n_archives, get_shuffle_partitions(spark)),
        1,
    )
    slices = map_batches(
        runs,
        partial(_partition_runs, _sample_range_bounds(runs, n_captures, n_files)),
        "part int, lines binary",
    )
    files = slices.groupBy("part").applyInArrow(
        lambda partition: _merge_slices(target, partition),
        "file string, first_key string, last_key string, n_captures bigint, n_last bigint",
    )
    return target.write_manifest(_with_offsets(store(files)))


def read_captures(
    spark: SparkSession, index_folder: str, url: str | None = None
) -> DataFrame:
    """Read all captures, or only those of `url`, pruning index files by key range.

    Returns `position` (within the whole index) and `capture_no` (within its `url_key`), both
    zero-based, plus `captured_at`, `url`, `page_id`, `record_type`, `refers_to`, `payload_bytes`,
    `payload_digest`, and the record's `file`, `offset` and `length`.
    """
    index = SharedFolder.at(spark, index_folder)
    files = index.read_manifest(spark)
    key = None if url is None else url_key(url)
    if key is not None:
        files = files.where(F.lit(key).between(F.col("first_key"), F.col("last_key")))
    lines = map_batches(
        files.repartition(get_shuffle_partitions(spark)),
        partial(_read_files, index, key),
        "position bigint, capture_no bigint, url_key string, time string, details string",
    )
    return lines.withColumn(
        "details", F.from_json("details", _DETAILS_SCHEMA)
    ).selectExpr(
        *("position", "capture_no", "url_key"),
        "try_to_timestamp(concat(time, 'Z'), 'yyyyMMddHHmmssX') AS captured_at",
        *(
            "details.url",
            "details.page_id",
            "details.type AS record_type",
            "details.refers_to",
        ),
        *("details.size AS payload_bytes", "details.digest AS payload_digest"),
        *("details.filename AS file", "details.offset", "details.length"),
    )


def _format_index_line(
    file_name: str, offset: int, length: int, record: Record
) -> bytes:
    fields, (size, digest) = record.fields, record.payload_summary()
    url = fields["warc-target-uri"]
    timestamp = re.sub(r"\D", "", fields["warc-date"])[:14]
    details = {"url": url, "type": record.kind, "digest": digest, "size": size}
    for json_key, field in (
        ("page_id", "warc-page-id"),
        ("refers_to", "warc-refers-to-page-id"),
    ):
        if field in fields:
            details[json_key] = int(fields[field])
    details |= {"filename": file_name, "offset": offset, "length": length}
    # The space delimiter sorts before any character in a key, so lines sort by key, then time.
    return f"{url_key(url)} {timestamp} {json.dumps(details)}\n".encode()


def _build_sorted_runs(
    folder: SharedFolder, run_captures: int, files: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for file_name in files["file"].to_pylist():
        with io.BufferedReader(folder.opened(file_name), _BUFFER_BYTES) as archive:
            lines = (
                _format_index_line(file_name, *entry) for entry in read_records(archive)
            )
            while run := sorted(islice(lines, run_captures)):
                yield pa.record_batch({"lines": [run]})


def _sample_range_bounds(runs: DataFrame, n_captures: int, n_files: int) -> list[bytes]:
    """Estimate bounds for `n_files` balanced ranges, using a fixed sample size per range."""
    is_sampled = (
        F.pmod(F.xxhash64("line"), F.lit(max(n_captures, 1)))
        < _SAMPLES_PER_FILE * n_files
    )
    lines = runs.select(F.explode("lines").alias("line")).where(is_sampled)
    sample = sorted(lines.toArrow()["line"].to_pylist())
    return sorted(
        {sample[len(sample) * i // n_files] for i in range(1, n_files) if sample}
    )


def _partition_runs(
    splitters: Sequence[bytes], runs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for run in runs["lines"]:
        partitions = groupby(run.as_py(), partial(bisect_right, splitters))
        part_ids, slices = zip(
            *((part_id, b"".join(lines)) for part_id, lines in partitions)
        )
        yield pa.record_batch(
            {"part": pa.array(part_ids, pa.int32()), "lines": pa.array(slices)}
        )


def _parse_line_key(line: bytes) -> str:
    return line[: line.index(b" ")].decode()


def _merge_slices(folder: SharedFolder, slices: pa.Table) -> pa.Table:
    file_name = f"index-{slices['part'][0].as_py():07d}.cdxj"
    manifest_entry = {
        "file": file_name,
        "first_key": None,
        "last_key": None,
        "n_captures": 0,
    }
    merged_lines = merge_runs(
        [io.BytesIO(lines) for lines in slices["lines"].to_pylist()]
    )
    with folder.created(file_name) as file:
        for key, group in groupby(merged_lines, _parse_line_key):
            lines = list(group)
            file.write(b"".join(lines))
            manifest_entry["first_key"] = manifest_entry["first_key"] or key
            manifest_entry["n_captures"] += len(lines)
    return pa.Table.from_pylist(
        [manifest_entry | {"last_key": key, "n_last": len(lines)}]
    )


def _with_offsets(files: DataFrame) -> DataFrame:
    """Add the `start` and `carried` offsets. The windows process only one row per index file."""
    file_window = Window.orderBy("file")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    running_key_count = F.sum("n_last").over(
        Window.partitionBy("last_key").orderBy("file")
    )
    key_continues = F.lag("last_key").over(file_window) == F.col("first_key")
    return (
        files.withColumn("n_last", running_key_count)
        .withColumn(
            "start", F.coalesce(F.sum("n_captures").over(preceding_window), F.lit(0))
        )
        .withColumn(
            "carried",
            F.when(key_continues, F.lag("n_last").over(file_window)).otherwise(0),
        )
        .drop("n_last")
    )


def _read_files(
    folder: SharedFolder, wanted: str | None, files: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    column_names = ["position", "capture_no", "url_key", "time", "details"]
    for manifest_entry in files.to_pylist():
        with io.BufferedReader(
            folder.opened(manifest_entry["file"]), _BUFFER_BYTES
        ) as file:
            rows = _number_captures(
                file, manifest_entry["start"], manifest_entry["carried"]
            )
            rows = (row for row in rows if wanted in (None, row[2]))
            while batch := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*batch)], column_names
                )


def _number_captures(
    lines: Iterator[bytes], position: int, capture_offset: int
) -> Iterator[tuple]:
    for _, group in groupby(lines, _parse_line_key):
        for capture_no, line in enumerate(group, capture_offset):
            yield position, capture_no, *line.decode().split(" ", 2)
            position += 1
        capture_offset = 0

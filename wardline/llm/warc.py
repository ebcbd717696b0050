"""Write pages to WARC archives with payload deduplication, and read records back."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import store
from wardline.llm.shared_files import SharedFolder
from wardline.llm.tasks import map_batches, map_partitions
from wardline.llm.warc_records import Capture, encode_record, read_records

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_RECORDS_PER_BATCH = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    timestamp_col: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to archives in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` is
    stored as a response record and the rest as revisits. Null IDs sort first, and ties are broken
    by URL and time. Duplicate rows produce duplicate records. A null `html` becomes an empty
    payload, and a null or empty URL becomes `about:blank`. The capture date comes from
    `timestamp_col`, or is the Unix epoch if that is omitted or null. Other columns are ignored.

    Archives roll over once they reach `archive_bytes`. Returns the manifest (`file`, `n_records`
    and `n_bytes`), which is empty for empty input.
    """
    output_folder = SharedFolder.new(pages.sparkSession, folder)
    timestamp = F.coalesce(*([timestamp_col] if timestamp_col else []), F.lit(_EPOCH))
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        _format_warc_date(timestamp),
    )
    captures = pages.select(
        capture.alias("capture"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    # Deduplicate on SHA-256, since collisions can be crafted for the SHA-1 used in the records.
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    records_to_write = (
        captures.join(store(originals), "content", "left")
        .sortWithinPartitions("content", "capture")
        .selectExpr("capture", "payload", "nullif(original, capture) AS original")
    )
    manifest = map_partitions(
        records_to_write,
        partial(_write_partition, output_folder, archive_bytes),
        "file string, n_records bigint, n_bytes bigint",
    )
    return output_folder.write_manifest(store(manifest))


def fetch_payloads(captures: DataFrame, folder: str) -> DataFrame:
    """Return `page_id`, `url` and the archived `payload` for each row of the capture index.

    Each record takes one range read. Revisit records store no payload and return null.
    """
    locations = captures.select("page_id", "url", "file", "offset", "length")
    return map_batches(
        locations.sortWithinPartitions("file", "offset"),
        partial(_fetch_payload_batches, SharedFolder.at(captures.sparkSession, folder)),
        "page_id bigint, url string, payload binary",
    )


def _format_warc_date(timestamp: Column) -> Column:
    """Format a timestamp as a WARC date, in UTC regardless of the session time zone."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}
    return F.to_csv(F.struct(timestamp.cast("timestamp")), options).alias("date")


def _write_partition(
    folder: SharedFolder, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        encode_record(
            Capture(*capture.values()),
            payload,
            original and Capture(*original.values()),
        )
        for batch in batches
        for capture, payload, original in zip(*batch.to_pydict().values())
    )
    for file_index in count():
        if (record := next(records, None)) is None:
            return
        file_name = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        n_records = n_bytes = 0
        with folder.created(file_name) as archive:
            while record:
                archive.write(record)
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                record = next(records, None) if n_bytes < archive_bytes else None
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _fetch_payload_batches(
    folder: SharedFolder, places: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for start in range(0, places.num_rows, _RECORDS_PER_BATCH):
        batch = places.slice(start, _RECORDS_PER_BATCH)
        payloads = []
        for file_name, locations in groupby(batch.to_pylist(), itemgetter("file")):
            with folder.opened(file_name) as archive:
                for location in locations:
                    member = io.BytesIO(
                        archive.read_at(location["length"], location["offset"])
                    )
                    ((_, _, record),) = read_records(member)
                    payloads.append(None if record.kind == "revisit" else record.body)
        yield batch.select(["page_id", "url"]).append_column(
            "payload", pa.array(payloads, "binary")
        )

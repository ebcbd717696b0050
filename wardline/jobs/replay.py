"""Replay CSV exports onto the log topic as keyed JSON records."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardline.operators.csv_lines import (
    to_json_records,
    limit_lines_per_file,
    prepare_replay_lines,
    with_line_width,
)
from wardline.session import cached
from wardline.sinks.table_store import Table, TableStore
from wardline.sources.topic import Topic

logger = logging.getLogger(__name__)

REJECTED_LINES = Table(
    "rejected_lines", "file_name string, line_no bigint, line string, reason string"
)
REPLAYED_FILES = Table(
    "replayed_files",
    "replay_id string, file_name string, partition_id bigint, sent bigint, rejected bigint",
)


@dataclass(frozen=True)
class ReplayReport:
    """Total counts of sent records and rejected lines, with a per-file breakdown in `files`."""

    sent: int
    rejected: int
    files: DataFrame


def replay(
    lines: DataFrame, topic: Topic, store: TableStore, limit: int | None = None
) -> ReplayReport:
    """Publish all valid data lines to `topic`, or only the first `limit` of each file.

    Lines with too few fields are written to `rejected_lines` instead of failing the replay. In a
    folder topic, each file gets its own partition with line numbers as offsets, which preserves
    ordering and makes every record traceable to its source line.
    """
    replay_id = F.lit(uuid.uuid4().hex)
    keyed_df = with_line_width(lines).withColumn(
        "partition_id", F.xxhash64(replay_id, "file_name")
    )
    # Cache before attaching headers so that the header lookup can reuse the cached lines.
    # Sorting by offset here saves a folder topic from sorting the much wider records later.
    with cached(keyed_df.sortWithinPartitions("partition_id", "line_no")) as lines:
        return _send(prepare_replay_lines(lines), replay_id, topic, store, limit)


def _send(
    validated_df: DataFrame,
    replay_id: Column,
    topic: Topic,
    store: TableStore,
    limit: int | None,
) -> ReplayReport:
    valid_df = validated_df.where("reason IS NULL")
    n_sent = F.count_if(F.isnull("reason"))
    if limit is not None:
        valid_df = limit_lines_per_file(valid_df, limit)
        n_sent = F.least(n_sent, F.lit(limit))

    topic.send(
        to_json_records(valid_df, "partition_id").select(
            "partition_id", F.col("line_no").alias("msg_offset"), "msg_key", "msg_value"
        )
    )

    totals = Observation()
    file_stats = (
        validated_df.groupBy("file_name", "partition_id")
        .agg(n_sent.alias("sent"), F.count("reason").alias("rejected"))
        .select("*", replay_id.alias("replay_id"))
        .observe(
            totals, F.sum("sent").alias("sent"), F.sum("rejected").alias("rejected")
        )
    )
    store.commit(
        add={
            REJECTED_LINES: validated_df.where("reason IS NOT NULL"),
            REPLAYED_FILES: file_stats,
        }
    )
    report = ReplayReport(
        sent=totals.get["sent"] or 0,
        rejected=totals.get["rejected"] or 0,
        files=store.read(REPLAYED_FILES).where(F.col("replay_id") == replay_id),
    )
    logger.info("sent %d records and set %d lines aside", report.sent, report.rejected)
    return report

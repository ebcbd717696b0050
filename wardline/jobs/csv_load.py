"""Load CSV exports into a typed log table partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.jobs.replay import REJECTED_LINES
from wardline.operators.csv_lines import parse_lines
from wardline.operators.skew import Lookup
from wardline.schema import EVENT_SCHEMA
from wardline.session import cached
from wardline.sinks.table_store import Table, TableStore


def _merge_line_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("file_name").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")
    )


LOADED_LOGS = Table(
    "logs",
    "file_name string, log_date date, "
    + EVENT_SCHEMA.replace("bytes_transferred string", "bytes_transferred bigint"),
    partition_by="log_date",
)
LOADED_FILES = Table(
    "loaded_files",
    "file_name string, first_line bigint, last_line bigint",
    _merge_line_spans,
)


def load_logs(lines: DataFrame, store: TableStore) -> None:
    """Append valid lines to the store's `logs` table and invalid lines to `rejected_lines`.

    The store tracks the last line loaded from each file, so loads are idempotent and
    incremental: reloading a file adds only the lines appended since the previous load.
    """
    spans = _merge_line_spans(
        lines.selectExpr("file_name", "line_no AS first_line", "line_no AS last_line")
    )
    if store.has_table(LOADED_FILES):
        lines = (
            Lookup.build(store.read(LOADED_FILES))
            .attach(lines, ["file_name"], "left")
            .where("last_line IS NULL OR line_no = first_line OR line_no > last_line")
            .select(*lines.columns)
        )
    rejected_line = F.when(F.isnotnull("reason"), F.col("line"))
    with cached(parse_lines(lines).withColumn("line", rejected_line)) as parsed:
        store.commit(
            add={
                LOADED_LOGS: parsed.where("reason IS NULL").hint(
                    "rebalance", "log_date"
                ),
                REJECTED_LINES: parsed.where("reason IS NOT NULL"),
                LOADED_FILES: spans,
            }
        )

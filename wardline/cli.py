"""Command-line interface: `wardline <command>` or `spark-submit wardline/__main__.py <command>`."""

import argparse
import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import backfill
from wardline.jobs.csv_load import load_logs
from wardline.jobs.migration import migrate
from wardline.jobs.replay import replay
from wardline.jobs.retention import KEEP_DAYS, apply_retention
from wardline.operators.batches import BATCH_SIZE
from wardline.operators.decoding import DECODERS
from wardline.operators.detectors import run_all_detectors
from wardline.plans import catalogue
from wardline.rules import BRUTE_FORCE, VOLUME, RuleSet
from wardline.schema import LOG_SCHEMA
from wardline.session import build_session
from wardline.sinks.alert_store import AlertStore
from wardline.sinks.database import DatabaseMirror, TargetTable
from wardline.sinks.table_store import Delivery, TableStore
from wardline.sources.csv_files import read_lines
from wardline.sources.tables import (
    TABLE_SCHEMAS,
    read_alert_tables,
    read_table,
    stream_table,
    table_path,
)
from wardline.sources.topic import StartPosition, Topic, resolve_topic
from wardline.streaming.allowlist import AllowlistJob
from wardline.streaming.archive import ArchiveJob
from wardline.streaming.blocklist import BlocklistJob
from wardline.streaming.breaches import BreachJob
from wardline.streaming.detection import DetectionJob
from wardline.streaming.early_warnings import EarlyWarningJob
from wardline.streaming.final_windows import BruteForceJob, VolumeJob
from wardline.streaming.ingest import IngestJob, QuarantineJob
from wardline.streaming.job import TRIGGER_SECONDS, Stream
from wardline.streaming.late_logs import LateLogJob
from wardline.streaming.per_batch import PerBatchJob
from wardline.streaming.preview import Preview
from wardline.streaming.throttle import ThrottleJob
from wardline.views import VIEWS

Arguments = argparse.Namespace

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
# `watch` jobs that read the log table and use a watermark to handle late data.
_WATERMARKED_JOBS = {
    "brute-force": BruteForceJob,
    "volume": VolumeJob,
    "early-warnings": EarlyWarningJob,
    "breaches": BreachJob,
    "late-logs": LateLogJob,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv`, using the given Spark session or creating a new one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    if arguments.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0] for name, query in catalogue().items()
        }
        print("\n".join(f"{name}: {summary}" for name, summary in summaries.items()))
    else:
        arguments.run(spark or build_session(), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(
        "wardline", description="Find threats in network logs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Callable, *option_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser.add_argument)
        return subparser.add_argument

    option = add_command("query", _query, _add_data_option, _add_result_options)
    option("name", choices=catalogue(), metavar="name", help="one of `wardline list`")

    option = add_command(
        "replay", _replay, _add_csv_options, _add_topic_options, _add_store_option
    )
    option(
        "--cap", type=_parse_positive_int, help="send only so many records of each file"
    )

    add_command("load", _load, _add_csv_options, _add_store_option)

    detect_options = (
        _add_topic_options,
        _add_store_option,
        _add_stream_options,
        _add_rule_options,
        _add_database_options,
    )
    option = add_command("detect", _detect, *detect_options)
    option("--mode", choices=[*DECODERS, "per-batch"], default="cleaned")
    option(
        "--start",
        type=_start,
        default="earliest",
        help="earliest, latest or an ISO time",
    )
    option(
        "--lateness", type=_parse_duration, help="how long windows stay open (for good)"
    )
    option(
        "--batch-size",
        type=_parse_positive_int,
        default=BATCH_SIZE,
        help="offsets, in per-batch mode",
    )
    option(
        "--database",
        metavar="FORMAT",
        help="mirror the store through this Spark connector",
    )
    option(
        "--preview",
        type=_parse_positive_int,
        metavar="ROWS",
        help="print received rows and new alerts",
    )

    add_command(
        "ingest", _ingest, _add_topic_options, _add_data_option, _add_stream_options
    )
    add_command(
        "quarantine",
        _quarantine,
        _add_topic_options,
        _add_store_option,
        _add_stream_options,
    )

    option = add_command(
        "archive", _archive, _add_topic_options, _add_store_option, _add_stream_options
    )
    option(
        "--lateness",
        type=_parse_duration,
        default="7d",
        help="how long copies are recognised (7d)",
    )

    option = add_command(
        "watch", _watch, _add_data_option, _add_store_option, _add_stream_options
    )
    option("job", choices=[*_WATERMARKED_JOBS, "throttle", "allowlist", "blocklist"])
    option(
        "--lateness",
        type=_parse_duration,
        default="10m",
        help="how long to wait for rows (10m)",
    )

    add_command(
        "scan", _scan, _add_delivery_options, _add_store_option, _add_rule_options
    )
    add_command(
        "backfill",
        _backfill,
        _add_delivery_options,
        _add_store_option,
        _add_rule_options,
    )
    add_command("migrate", _migrate, _add_data_option, _add_store_option)

    option = add_command("mirror", _mirror, _add_store_option, _add_database_options)
    option("--database", metavar="FORMAT", required=True, help="the Spark connector")

    option = add_command("retain", _retain, _add_store_option)
    option(
        "--days",
        type=_parse_positive_int,
        default=KEEP_DAYS,
        help="the dates to keep in the feed",
    )

    option = add_command("show", _show, _add_store_option, _add_result_options)
    option("view", choices=VIEWS)

    add_command("unused", _list_unused, _add_store_option)
    return parser


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a built-in query over stored tables."""
    _output_result(catalogue()[arguments.name](spark, arguments.data), arguments)


def _replay(spark: SparkSession, arguments: Arguments) -> None:
    """Send CSV exports to the log topic as keyed JSON records."""
    store = TableStore(spark, arguments.store)
    report = replay(
        _read_input_lines(spark, arguments),
        _build_topic(arguments),
        store,
        arguments.cap,
    )
    print(f"{report.sent} records sent, {report.rejected} lines rejected")


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load CSV exports into a typed log table partitioned by date."""
    load_logs(_read_input_lines(spark, arguments), TableStore(spark, arguments.store))


def _detect(spark: SparkSession, arguments: Arguments) -> None:
    """Run the three detectors on the log topic and update the alert store."""
    job_args = (spark, _build_topic(arguments), arguments.store, arguments.checkpoint)
    options = {
        "start": arguments.start,
        "batch_limit": arguments.batch_limit,
        "rules": _build_rules(arguments),
    }
    if arguments.database:
        options["mirror"] = _build_database_mirror(arguments)
    if arguments.preview:
        options["preview"] = Preview(alerts=arguments.preview)
    if arguments.mode == "per-batch":
        job = PerBatchJob(*job_args, batch_size=arguments.batch_size, **options)
    else:
        job = DetectionJob(
            *job_args, decoding=arguments.mode, lateness=arguments.lateness, **options
        )
    _run_stream(job, arguments)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Append records from the log topic to the network_logs table for querying."""
    path = table_path(arguments.data, "network_logs")
    _run_stream(
        IngestJob(_stream_records(spark, arguments), path, arguments.checkpoint),
        arguments,
    )


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Quarantine log topic records rejected during cleaning, with the rejection reason."""
    job = QuarantineJob(
        _stream_records(spark, arguments), arguments.store, arguments.checkpoint
    )
    _run_stream(job, arguments)


def _archive(spark: SparkSession, arguments: Arguments) -> None:
    """Archive the log topic by date, deduplicating resent records."""
    job_args = (
        _stream_records(spark, arguments),
        arguments.store,
        arguments.checkpoint,
    )
    _run_stream(ArchiveJob(*job_args, lateness=arguments.lateness), arguments)


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on a stored table as files are added to it."""
    table = "alert_feed" if arguments.job == "blocklist" else "network_logs"
    source = stream_table(spark, arguments.data, table, arguments.batch_limit)
    job_args = (source, arguments.store, arguments.checkpoint)
    if arguments.job == "blocklist":
        job = BlocklistJob(*job_args)
    elif arguments.job == "throttle":
        job = ThrottleJob(*job_args)
    elif arguments.job == "allowlist":
        job = AllowlistJob(
            *job_args, ranges=read_table(spark, arguments.data, "network_ranges")
        )
    else:
        job = _WATERMARKED_JOBS[arguments.job](*job_args, lateness=arguments.lateness)
    _run_stream(job, arguments)


def _scan(spark: SparkSession, arguments: Arguments) -> None:
    """Run the three detectors on stored logs and add their alerts to the alert store."""
    logs = spark.read.schema(LOG_SCHEMA).parquet(arguments.logs)
    rules = _build_rules(arguments)
    # A directory with new files is rescanned in full; the store skips alerts it already has.
    input_hash = hashlib.sha256(
        repr((sorted(logs.inputFiles()), rules)).encode()
    ).hexdigest()
    delivery = Delivery(arguments.delivery or input_hash)
    _report_if_already_applied(
        AlertStore(spark, arguments.store).record(
            run_all_detectors(logs, rules), delivery
        )
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Incrementally update a detailed alert table with new and late-arriving logs."""
    store = TableStore(spark, arguments.store)
    rules = _build_rules(arguments)
    if arguments.delivery:
        logs = spark.read.schema(LOG_SCHEMA).parquet(arguments.logs)
        _report_if_already_applied(
            backfill.add_logs(logs, store, Delivery(arguments.delivery), rules)
        )
    else:
        _report_if_already_applied(backfill.add_new_files(arguments.logs, store, rules))


def _migrate(spark: SparkSession, arguments: Arguments) -> None:
    """Initialize an alert store from external tables, reconciling inconsistencies."""
    migrate(
        *read_alert_tables(spark, arguments.data), AlertStore(spark, arguments.store)
    )


def _mirror(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the entire alert store to a database."""
    _build_database_mirror(arguments).publish_all(AlertStore(spark, arguments.store))


def _retain(spark: SparkSession, arguments: Arguments) -> None:
    """Roll up the feed's older alerts into a daily archive."""
    apply_retention(AlertStore(spark, arguments.store), arguments.days)


def _show(spark: SparkSession, arguments: Arguments) -> None:
    """Print or export a job's stored output, even while the job is running."""
    _output_result(VIEWS[arguments.view](AlertStore(spark, arguments.store)), arguments)


def _list_unused(spark: SparkSession, arguments: Arguments) -> None:
    """List the directories no longer referenced by a store's latest version."""
    for directory in AlertStore(spark, arguments.store).unused_folders():
        print(directory)


def _add_data_option(option: Callable) -> None:
    option("--data", required=True, help="the folder that holds the tables")


def _add_store_option(option: Callable) -> None:
    option("--store", required=True, help="the folder of the job's tables")


def _add_result_options(option: Callable) -> None:
    option(
        "--output",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    option(
        "--rows", type=_parse_positive_int, default=20, help="how many rows to print"
    )


def _add_csv_options(option: Callable) -> None:
    option("csv", help="a CSV file or a folder of them")
    option(
        "--line-table",
        action="store_true",
        help="read a Parquet table of numbered lines",
    )


def _add_topic_options(option: Callable) -> None:
    option("--topic", required=True, help="kafka://host:port/name, or a folder")
    option(
        "--topic-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


def _add_database_options(option: Callable) -> None:
    option(
        "--database-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    option(
        "--database-table",
        type=_target,
        action="append",
        default=[],
        metavar="TABLE=NAME[:COLUMN,...]",
        help="the database's own name and columns for feed, counters or metadata",
    )


def _add_stream_options(option: Callable) -> None:
    option(
        "--checkpoint", required=True, help="the folder of the job's progress and state"
    )
    option(
        "--trigger",
        type=_parse_duration,
        default=f"{TRIGGER_SECONDS}s",
        help="time between batches",
    )
    option(
        "--batch-limit",
        type=_parse_positive_int,
        help="records (Kafka) or files (folder) to a batch",
    )
    option(
        "--until",
        choices=["stopped", "caught-up", "finished"],
        default="stopped",
        help="finished is caught-up for an input that has ended: open windows are closed too",
    )


def _add_rule_options(option: Callable) -> None:
    option(
        "--attempts",
        type=_parse_positive_int,
        default=BRUTE_FORCE.threshold,
        help="brute-force limit",
    )
    option(
        "--bytes",
        type=_parse_positive_int,
        default=VOLUME.threshold,
        help="volume limit",
    )


def _add_delivery_options(option: Callable) -> None:
    option("logs", help="a Parquet table of log rows")
    option(
        "--delivery",
        help="a name under which these logs count only once (by their files)",
    )


def _read_input_lines(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.line_table:
        return spark.read.schema(TABLE_SCHEMAS["csv_lines"]).parquet(arguments.csv)
    return read_lines(spark, arguments.csv)


def _build_topic(arguments: Arguments) -> Topic:
    return resolve_topic(arguments.topic, dict(arguments.topic_option))


def _stream_records(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return _build_topic(arguments).stream(
        spark, arguments.checkpoint, "earliest", arguments.batch_limit
    )


def _build_database_mirror(arguments: Arguments) -> DatabaseMirror:
    options = dict(arguments.database_option)
    targets = dict(arguments.database_table)
    return DatabaseMirror(arguments.database, options, targets)


def _build_rules(arguments: Arguments) -> RuleSet:
    return RuleSet(
        brute_force=replace(BRUTE_FORCE, threshold=arguments.attempts),
        volume=replace(VOLUME, threshold=arguments.bytes),
    )


def _run_stream(job: Stream, arguments: Arguments) -> None:
    if arguments.until == "finished":
        job.finish()
    elif arguments.until == "caught-up":
        job.catch_up()
    else:
        job.start(arguments.trigger.total_seconds()).awaitTermination()


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=80)


def _report_if_already_applied(committed: bool) -> None:
    if not committed:
        print("this delivery was applied before; nothing has changed")


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a positive number, got {text}")
    return int(text)


def _parse_duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a time such as 5s, 10m, 2h or 7d, got {text}"
        )
    return timedelta(**{_TIME_UNITS[match[2]]: float(match[1])})


def _start(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _target(text: str) -> tuple[str, TargetTable]:
    table, target = _parse_key_value(text)
    name, _, columns = target.partition(":")
    return table, (
        TargetTable(name, columns.split(",")) if columns else TargetTable(name)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value

"""Decode topic records into log rows. Malformed payloads never fail a job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.evaluation import pushdown_barrier
from wardline.functions.times import parse_iso_time, parse_repaired_time, parse_time
from wardline.schema import LOG_FIELDS, PAYLOAD_SCHEMA, RECORD_ID

Decoder = Callable[..., DataFrame]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def decode_lenient(records: DataFrame, *keep: str) -> DataFrame:
    """Decode each record into a log row with its `keep` columns. Unparseable values become null."""
    parsed_df = _parse_string_fields(records, *keep)
    return parsed_df.withColumn("timestamp", pushdown_barrier(parse_time("timestamp")))


def decode_repaired(records: DataFrame, *keep: str) -> DataFrame:
    """Decode like `decode_lenient`, but strip invalid characters from timestamps before parsing."""
    return _with_repaired_time(_parse_string_fields(records, *keep))


def decode_cleaned(records: DataFrame, *keep: str) -> DataFrame:
    """Decode records, dropping those without a valid timestamp after repair."""
    return decode_repaired(records, *keep).where("timestamp IS NOT NULL")


DECODERS: dict[str, Decoder] = {"lenient": decode_lenient, "cleaned": decode_cleaned}


def decode_to_log_rows(records: DataFrame) -> DataFrame:
    """Decode every record into a log table row with a deterministic `log_id`.

    The ID packs the partition into the top 16 bits and the offset into the rest. Replayed files use
    hashes as partition IDs; their remaining bits are XORed in, spreading files across the ID space.
    """
    log_id_expr = (
        "shiftleft(partition_id, 48) ^ (partition_id & ~65535) ^ msg_offset AS log_id"
    )
    decoded_df = decode_lenient(records, "appended_at")
    return decoded_df.selectExpr(log_id_expr, *LOG_FIELDS, "appended_at AS received_at")


def decode_with_exact_time_flag(records: DataFrame) -> DataFrame:
    """Decode every record with timestamp repair; `exact_time` flags those valid without repair."""
    is_exact = pushdown_barrier(parse_time("timestamp").isNotNull())
    return _with_repaired_time(
        _parse_string_fields(records).withColumn("exact_time", is_exact)
    )


def get_dropped_records(records: DataFrame) -> DataFrame:
    """Return the raw records that `decode_cleaned` drops, each with its rejection reason."""
    raw_timestamp = F.col("payload.timestamp")
    reason = (
        F.when(F.isnull("msg_value"), "null_payload")
        .when(
            F.isnull("payload") | F.isnotnull("payload.unreadable"), "not_json_object"
        )
        .when(raw_timestamp.isNull(), "no_timestamp")
        .otherwise("bad_timestamp")
    )
    return (
        records.withColumn(
            "payload", _parse_payload(f"{PAYLOAD_SCHEMA}, unreadable string")
        )
        .where(parse_repaired_time(raw_timestamp).isNull())
        .select(
            *records.columns,
            reason.alias("reason"),
            raw_timestamp.alias("timestamp_text"),
        )
    )


def recover_dropped_logs(records: DataFrame) -> DataFrame:
    """Recover log rows that `decode_cleaned` drops only because of their timestamp format."""
    return (
        _parse_string_fields(records)
        .where(parse_repaired_time("timestamp").isNull())
        .withColumn("timestamp_text", F.col("timestamp"))
        .withColumn("timestamp", pushdown_barrier(parse_iso_time("timestamp_text")))
        .where("timestamp IS NOT NULL")
    )


def _parse_string_fields(records: DataFrame, *keep: str) -> DataFrame:
    parsed_df = records.select(
        *RECORD_ID, *keep, _parse_payload(PAYLOAD_SCHEMA).alias("payload")
    )
    return parsed_df.select(*RECORD_ID, *keep, "payload.*")


def _with_repaired_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "timestamp", pushdown_barrier(parse_repaired_time("timestamp"))
    )


def _parse_payload(schema: str) -> Column:
    return pushdown_barrier(
        F.from_json(F.col("msg_value").cast("string"), schema, _STRICT_JSON_OPTIONS)
    )

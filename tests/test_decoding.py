"""Tests for decoding topic records into log rows. The malformed payloads are synthetic."""

import pytest

from tests.support import at, make_df, record, collect_rows, values
from wardline.operators.decoding import (
    decode_cleaned,
    decode_lenient,
    get_dropped_records,
    recover_dropped_logs,
)
from wardline.operators.topic_audit import find_offset_gaps
from wardline.schema import LOG_FIELDS

TIMESTAMP_FIELD = b'"timestamp": "2026-03-07T12:00:00"'
NON_OBJECT_PAYLOADS = [
    b"",
    b" ",
    b"text",
    b"5",
    b"null",
    b"[]",
    b"[{%s}]" % TIMESTAMP_FIELD,
    b"{%s," % TIMESTAMP_FIELD,
    b"\xff",
]
# Maps each payload to its expected drop reason, or None if it passes cleaning.
PAYLOADS = {
    b"{%s}" % TIMESTAMP_FIELD: None,
    b'{"timestamp": " 2026-03-07T12:00:00Z"}': None,
    b'{"timestamp": "2026-03-07 13:00:00+01:00"}': "bad_timestamp",
    b'{"timestamp": ""}': "bad_timestamp",
    b'{"timestamp": 5}': "bad_timestamp",
    b'{"timestamp": null}': "no_timestamp",
    b'{"Timestamp": "2026-03-07T12:00:00"}': "no_timestamp",
    b'{"unreadable": "a field like any other"}': "no_timestamp",
    None: "null_payload",
    **dict.fromkeys(NON_OBJECT_PAYLOADS, "not_json_object"),
}


def make_records_df(spark, payloads):
    return make_df(
        spark,
        "topic_records",
        [record(payload, offset) for offset, payload in enumerate(payloads)],
    )


def test_lenient_decoding_keeps_all_records_but_parses_only_exact_timestamp_format(
    spark,
):
    decoded_df = decode_lenient(make_records_df(spark, PAYLOADS))
    null_timestamp_rows = [(offset, None) for offset in range(1, len(PAYLOADS))]
    assert values(decoded_df, "msg_offset", "timestamp") == [
        (0, at(0)),
        *null_timestamp_rows,
    ]


def test_every_record_is_either_cleaned_or_quarantined_unchanged(spark):
    records = make_records_df(spark, PAYLOADS)
    assert values(decode_cleaned(records), "msg_offset", "timestamp") == [
        (0, at(0)),
        (1, at(0)),
    ]
    drop_reasons = dict(values(get_dropped_records(records), "msg_value", "reason"))
    assert drop_reasons == {
        payload: reason for payload, reason in PAYLOADS.items() if reason
    }


def test_recovery_returns_only_records_dropped_by_cleaning(spark):
    recovered_df = recover_dropped_logs(make_records_df(spark, PAYLOADS))
    assert values(recovered_df, "msg_offset", "timestamp") == [(2, at(0))]


def test_non_object_payload_decodes_to_all_nulls(spark):
    decoded_df = decode_lenient(make_records_df(spark, NON_OBJECT_PAYLOADS))
    assert values(decoded_df, *LOG_FIELDS) == [(None,) * len(LOG_FIELDS)] * len(
        NON_OBJECT_PAYLOADS
    )


def test_fields_are_extracted_as_strings_by_exact_top_level_key(spark):
    payload = (
        b'{"source_ip": "a", "source_ip": "b", "Dest_ip": "c", "more": {"protocol": "d"},'
        b' "action": true, "bytes_transferred": 5, "user_agent": " \\u00e9\\n",'
        b' "request_path": "/\xff"}'
    )
    (row,) = collect_rows(
        decode_lenient(make_records_df(spark, [payload])).select(*LOG_FIELDS)
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "source_ip": "b",
        "action": "true",
        "bytes_transferred": "5",
        "user_agent": " é\n",
        "request_path": "/\ufffd",
    }


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_offset_gaps_are_found_within_and_between_blocks(spark, block_size):
    offsets_by_partition = {0: [2, 3, 4, 6, 7, 20, 21], 1: [5, 9]}
    rows = [
        record(None, offset, partition)
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    gaps = find_offset_gaps(make_df(spark, "topic_records", rows), block_size)
    assert values(
        gaps, "partition_id", "first_missing", "last_missing", "missing_records"
    ) == [
        (0, 5, 5, 1),
        (0, 8, 19, 12),
        (1, 6, 8, 3),
    ]

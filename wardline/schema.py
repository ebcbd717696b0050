"""Schemas for log rows, topic records and alerts."""

# The ten fields of a log row, in sensor export order.
LOG_FIELDS = (
    "timestamp",
    "source_ip",
    "dest_ip",
    "protocol",
    "action",
    "threat_label",
    "log_type",
    "bytes_transferred",
    "user_agent",
    "request_path",
)
TEXT_FIELDS = LOG_FIELDS[1:]

_TEXT_COLUMNS = ", ".join(f"{name} string" for name in TEXT_FIELDS)

# Every payload field is serialized as a string; decoding converts only the timestamp.
PAYLOAD_SCHEMA = f"timestamp string, {_TEXT_COLUMNS}"
EVENT_SCHEMA = f"timestamp timestamp, {_TEXT_COLUMNS}"
LOG_SCHEMA = f"log_id bigint, {EVENT_SCHEMA}, received_at timestamp"

RECORD_ID = ("partition_id", "msg_offset")
RECORD_SCHEMA = (
    "partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, "
    "appended_at timestamp"
)

# Alert schema shared by all detectors; columns that a detector does not populate are null.
ALERT_SCHEMA = (
    "alert_id string, alert_type string, severity string, source_ip string, dest_ip string, "
    "protocol string, user_agent string, request_path string, attempts bigint, "
    "volume_transferred bigint, description string, event_time timestamp, "
    "window_start timestamp, window_end timestamp, log_id bigint"
)


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a "name type, name type" DDL string into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(", "))

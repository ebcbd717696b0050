"""Helpers for building small test inputs and comparing results. All traffic is synthetic."""

import contextlib
import io
import json
import math
import os
import time
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wardline.plans.sql import load_plain_sql
from wardline.schema import LOG_FIELDS, parse_column_types
from wardline.sources.tables import TABLE_SCHEMAS

START = datetime(2026, 3, 7, 12, 0, tzinfo=UTC)
# Offset from `START`, in seconds, to a time that is in the past on any machine's clock.
PAST_OFFSET_SECONDS = -3650 * 86400
MIB = 1024 * 1024
CSV_HEADER = ",".join(LOG_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}
_ids = count(1)


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_log(second, received=None, **overrides):
    """Build a benign log row `second` seconds after `START`, with `overrides` applied."""
    return {
        "log_id": next(_ids),
        "timestamp": at(second),
        "source_ip": "10.0.0.1",
        "dest_ip": "10.9.9.9",
        "protocol": "TCP",
        "action": "allowed",
        "threat_label": "benign",
        "log_type": "firewall",
        "bytes_transferred": "1",
        "user_agent": None,
        "request_path": None,
        "received_at": at((second or 0) if received is None else received),
        **overrides,
    }


def make_blocked_log(second, received=None, **overrides):
    return make_log(second, received, action="blocked", **overrides)


def make_transfer_log(second, size, received=None, **overrides):
    return make_log(second, received, bytes_transferred=str(size), **overrides)


def encode_payload(row):
    fields = {name: row[name] for name in LOG_FIELDS}
    if isinstance(fields["timestamp"], datetime):
        fields["timestamp"] = fields["timestamp"].strftime("%Y-%m-%dT%H:%M:%S")
    return json.dumps(fields).encode()


def record(payload, offset=None, partition=0):
    """Build a topic record from a log row or raw bytes."""
    is_row = isinstance(payload, dict)
    return {
        "partition_id": partition,
        "msg_offset": next(_ids) if offset is None else offset,
        "msg_key": b"key",
        "msg_value": encode_payload(payload) if is_row else payload,
        "appended_at": payload["received_at"] if is_row else START,
    }


def make_csv_line_rows(file_name, *lines, first_line=1):
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first_line)
    ]


def make_arrow_table(table_name, rows):
    columns = parse_column_types(TABLE_SCHEMAS[table_name]).items()
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_logs_df(spark, rows):
    return make_df(spark, "network_logs", rows)


def table(spark, **columns):
    """Create a DataFrame from lists of values keyed by column name."""
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark, expression, inputs):
    """Evaluate `expression(column)` on each input and return the results in input order."""
    input_df = table(spark, place=range(len(inputs)), given=list(inputs))
    result_df = input_df.select("place", expression(F.col("given")).alias("result"))
    return [
        row["result"]
        for row in sorted(collect_rows(result_df), key=lambda row: row["place"])
    ]


def physical_plan(result):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def append_to_table(data_dir, table_name, rows):
    """Append rows to a table in `data_dir` as a file that streams read after all earlier files."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file first so a running stream cannot pick up a partial file.
    temp_path = table_dir / ".draft"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    os.utime(temp_path, (time.time() - 3600 + file_index,) * 2)
    temp_path.rename(table_dir / f"delivery-{file_index:04d}.parquet")
    return str(table_dir)


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalise_value(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def values(result, *columns):
    """Return the selected columns as sorted tuples, or as sorted values for a single column."""
    selected_rows = [
        tuple(row[column] for column in columns) for row in collect_rows(result)
    ]
    selected_rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in selected_rows] if len(columns) == 1 else selected_rows


def run_sql(data_dir, statement):
    """Run SQL in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, data_dir, query_name):
    """Assert that `result` matches the named reference SQL query on all of that query's columns."""
    expected = run_sql(data_dir, load_plain_sql(query_name))
    assert_same_rows(result.select(*expected.column_names), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_non_float_sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _approx_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _non_float_sort_key(row):
    return repr([value for value in row.values() if not isinstance(value, float)])


def _approx_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected

"""Parse CSV exports with headers, given as rows of `file_name`, `line_no` and `line`.

A file's header is its lowest-numbered line. Headers are parsed once and joined to the data lines
as a lookup table, so a file of any size keeps the parallelism it was read with.

Lines are split in two ways. Replay splits on every comma, so a quoted comma shifts later values.
Loading uses quote-aware parsing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.evaluation import pushdown_barrier
from wardline.functions.numbers import floor_divide, read_bigint
from wardline.functions.text import split_at_commas, split_csv
from wardline.functions.times import parse_repaired_time, utc_date
from wardline.operators.skew import Lookup, estimate_row_bytes
from wardline.schema import LOG_FIELDS
from wardline.session import materialize_with_metrics

_EXPECTED_FIELD_COUNT = len(LOG_FIELDS)

# Salt buckets per file, so a replay with a limit can find the first records in parallel.
_SALT_BUCKETS = 64
_LINES_PER_BLOCK = 1_000_000


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header as `file_name`, `header_no` and `header`.

    Header line numbers are computed without reading the text, then only those lines are fetched.
    """
    header_keys = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    header_keys, metrics = materialize_with_metrics(
        header_keys, size=F.sum(estimate_row_bytes(header_keys)), last=F.max("line_no")
    )
    candidate_lines = lines.where(F.col("line_no") <= metrics["last"])
    headers = Lookup(header_keys, metrics["size"] or 0).attach(
        candidate_lines, header_keys.columns
    )
    return headers.selectExpr("file_name", "line_no AS header_no", "line AS header")


def with_line_width(lines: DataFrame) -> DataFrame:
    """Add `line_width`, the number of comma-separated fields, unless the column already exists."""
    if "line_width" in lines.columns:
        return lines
    return lines.withColumn("line_width", _count_fields("line"))


def prepare_replay_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with their header's field names, and a `reason` if they can't be sent.

    `names` holds the distinct names among the first ten header fields; `places` holds the 1-based
    position of each name's last occurrence.
    """
    header_fields = F.slice(split_at_commas(F.col("header")), 1, _EXPECTED_FIELD_COUNT)
    headers = (
        get_header_lines(lines)
        .withColumn("pieces", header_fields)
        .withColumn("names", F.array_distinct("pieces"))
        .select(
            "file_name",
            "header_no",
            "names",
            F.transform(
                "names", lambda name: _last_array_position("pieces", name)
            ).alias("places"),
            F.when(F.size("pieces") < _EXPECTED_FIELD_COUNT, "short_header").alias(
                "reason"
            ),
        )
    )
    is_short_line = F.col("line_width") < _EXPECTED_FIELD_COUNT
    return (
        _get_data_lines(with_line_width(lines), headers)
        .withColumn("reason", F.coalesce("reason", F.when(is_short_line, "short_line")))
        .drop("line_width")
    )


def limit_lines_per_file(lines: DataFrame, limit: int) -> DataFrame:
    """Return each file's first `limit` lines, salting to avoid sorting a whole file in one task."""
    salt = F.pmod(
        floor_divide(F.col("line_no"), _LINES_PER_BLOCK), F.lit(_SALT_BUCKETS)
    )
    for partition_cols in (["file_name", salt], ["file_name"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("line_no")
        )
        lines = (
            lines.withColumn("place", row_number)
            .where(F.col("place") <= limit)
            .drop("place")
        )
    return lines


def to_json_records(lines: DataFrame, *keep: str) -> DataFrame:
    """Serialize valid lines from `prepare_replay_lines` as JSON objects.

    The message key is the line's second field. The `keep` columns are passed through.
    """
    fields = F.col("pieces")
    values = F.transform("places", lambda position: F.element_at(fields, position))
    return lines.withColumn("pieces", split_at_commas(F.col("line"))).select(
        "file_name",
        "line_no",
        *keep,
        fields[1].cast("binary").alias("msg_key"),
        F.to_json(F.map_from_arrays("names", values)).cast("binary").alias("msg_value"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed log rows per RFC 4180, setting `reason` on invalid rows."""
    headers = (
        get_header_lines(lines)
        .withColumn("fields", split_csv(_strip_carriage_return("header")))
        .withColumn("names", F.slice("fields", 1, _EXPECTED_FIELD_COUNT))
        .select(
            "file_name",
            "header_no",
            F.transform(
                _field_names(), lambda name: _last_array_position("names", name)
            ).alias("places"),
            _malformed_reason("bad_header_quoting", "short_header").alias(
                "header_fault"
            ),
        )
    )
    field_exprs = {
        name: F.expr(f"nullif(try_element_at(fields, places[{index}]), '')")
        for index, name in enumerate(LOG_FIELDS)
    }
    return (
        _get_data_lines(lines, headers)
        .withColumn("text", _strip_carriage_return("line"))
        .withColumn("fields", pushdown_barrier(split_csv(F.col("text"))))
        .withColumns(field_exprs)
        .withColumn("timestamp", pushdown_barrier(parse_repaired_time("timestamp")))
        .withColumn("bytes_transferred", read_bigint(F.col("bytes_transferred")))
        .select(
            "file_name",
            "line_no",
            "line",
            F.coalesce(
                "header_fault",
                _malformed_reason("bad_quoting", "short_line"),
                F.when(F.isnull("timestamp"), "bad_timestamp"),
            ).alias("reason"),
            utc_date("timestamp").alias("log_date"),
            *LOG_FIELDS,
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's header errors and suspect line counts, as parsed by a replay."""
    headers = get_header_lines(lines).select(
        "file_name", "header_no", split_at_commas(F.col("header")).alias("names")
    )
    lookup = Lookup.build(headers)
    line = F.col("line")
    names = F.col("names")
    field_count = _count_fields("line")
    # Check for the first field name up front, so nearly all lines skip the split.
    is_repeated_header = line.contains(names[0]) & (split_at_commas(line) == names)
    line_counts = (
        lookup.attach(lines, ["file_name"])
        .where("line_no > header_no")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(field_count < _EXPECTED_FIELD_COUNT).alias("short_lines"),
            F.count_if(field_count > F.size("names")).alias("wide_lines"),
            F.count_if(is_repeated_header).alias("repeated_headers"),
        )
    )
    header_checks = lookup.table.select(
        "file_name",
        F.array_except(
            _field_names(), F.slice("names", 1, _EXPECTED_FIELD_COUNT)
        ).alias("missing_fields"),
        F.get("names", 1).alias("key_field"),
    )
    return line_counts.join(header_checks, "file_name", "right").fillna(0)


def _get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return (
        Lookup.build(headers).attach(lines, ["file_name"]).where("line_no > header_no")
    )


def _field_names() -> Column:
    return F.lit(list(LOG_FIELDS))


def _count_fields(line_col: str) -> Column:
    return F.size(F.split(line_col, ","))


def _last_array_position(array_col: str, value: Column) -> Column:
    """Return the 1-based position of the last occurrence of `value`, or null if it is absent."""
    reverse_position = F.array_position(F.reverse(array_col), value)
    return F.when(reverse_position > 0, F.size(array_col) + 1 - reverse_position).cast(
        "int"
    )


def _strip_carriage_return(line_col: str) -> Column:
    text = F.col(line_col)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _malformed_reason(quoting_reason: str, too_short_reason: str) -> Column:
    return F.when(F.isnull("fields"), quoting_reason).when(
        F.size("fields") < _EXPECTED_FIELD_COUNT, too_short_reason
    )

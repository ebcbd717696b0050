"""Tests for reading, replaying and loading CSV exports, using synthetic valid and malformed lines."""

import json
from datetime import date

from tests.support import CSV_HEADER, make_csv_line_rows, make_df, physical_plan, values
from wardline.jobs.csv_load import LOADED_LOGS, load_logs
from wardline.jobs.replay import REJECTED_LINES, replay
from wardline.operators.csv_lines import get_header_lines
from wardline.schema import RECORD_ID
from wardline.session import session_settings
from wardline.sinks.table_store import TableStore
from wardline.sources.csv_files import read_lines
from wardline.sources.tables import read_table
from wardline.sources.topic import FolderTopic


def make_csv_line(source="a", time="2026-03-07T12:00:00", agent="Browser", path="/"):
    return f"{time},{source},10.9.9.9,TCP,allowed,benign,ids,12,{agent},{path}"


def run_replay(spark, base_dir, lines, cap=None):
    topic = FolderTopic(f"{base_dir}/topic")
    store = TableStore(spark, f"{base_dir}/store")
    report = replay(make_df(spark, "csv_lines", lines), topic, store, cap)
    return report, topic.read(spark), store.read(REJECTED_LINES)


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 500)]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "long.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "short.csv").write_bytes(b"one\ntw\xff\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = values(
            read_lines(spark, str(tmp_path)), "file_name", "line_no", "line"
        )
    assert [
        (name.rsplit("/")[-1], line_no, text) for name, line_no, text in actual
    ] == [
        *[("long.csv", line_no, text) for line_no, text in enumerate(lines, 1)],
        ("short.csv", 1, "one"),
        ("short.csv", 2, "tw\ufffd"),
    ]


def test_replay_splits_on_every_comma_and_uses_header_field_names(spark, tmp_path):
    header = CSV_HEADER.replace("source_ip", " sender\t").replace("protocol", "action")
    lines = make_csv_line_rows(
        "f", header, make_csv_line(source="\xa0é ", agent='"Browser, new"')
    )
    _, records, _ = run_replay(spark, tmp_path, lines)
    ((key, value),) = values(records, "msg_key", "msg_value")
    assert key == "é".encode()
    assert json.loads(value) == {
        "timestamp": "2026-03-07T12:00:00",
        "sender": "é",
        "dest_ip": "10.9.9.9",
        "action": "allowed",
        "threat_label": "benign",
        "log_type": "ids",
        "bytes_transferred": "12",
        "user_agent": '"Browser',
        "request_path": 'new"',
    }


def test_replay_rejects_short_lines_and_reports_accurate_counts(spark, tmp_path):
    lines = [
        *make_csv_line_rows(
            "good",
            CSV_HEADER,
            make_csv_line(),
            "",
            make_csv_line()[:30],
            make_csv_line() + ",more",
        ),
        *make_csv_line_rows("bad", "timestamp,source_ip", make_csv_line()),
    ]
    report, records, rejects = run_replay(spark, tmp_path, lines)
    assert (report.sent, report.rejected) == (2, 3)
    assert values(records, "msg_offset") == [2, 5]
    assert values(rejects, "file_name", "line_no", "reason") == [
        ("bad", 2, "short_header"),
        ("good", 3, "short_line"),
        ("good", 4, "short_line"),
    ]


def test_replay_reads_each_line_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines = make_df(
        spark,
        "csv_lines",
        make_csv_line_rows("f", CSV_HEADER, make_csv_line(), "short"),
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    store = TableStore(spark, f"{tmp_path}/store")
    report = replay(lines.mapInArrow(count_rows, lines.schema), topic, store)
    assert (report.sent, report.rejected, rows_read.value) == (1, 1, 3)


def test_replay_writes_in_offset_order_without_extra_sort(spark, tmp_path):
    plans = []

    class PlanCapturingTopic(FolderTopic):
        def send(self, records):
            plans.extend(
                map(physical_plan, (records, records.sortWithinPartitions(*RECORD_ID)))
            )
            super().send(records)

    reversed_lines = make_df(
        spark,
        "csv_lines",
        make_csv_line_rows("f", CSV_HEADER, *[make_csv_line()] * 3)[::-1],
    ).coalesce(1)
    topic = PlanCapturingTopic(f"{tmp_path}/topic")
    replay(reversed_lines, topic, TableStore(spark, f"{tmp_path}/store"))
    assert [row.msg_offset for row in topic.read(spark).collect()] == [2, 3, 4]
    baseline_sort_count, ordered_sort_count = (plan.count(") Sort") for plan in plans)
    assert ordered_sort_count == baseline_sort_count


def test_replay_handles_nulls_duplicate_lines_and_header_only_files(spark, tmp_path):
    header, *data = make_csv_line_rows(
        "f", CSV_HEADER, make_csv_line("a"), "short", first_line=7
    )
    lines = [
        *[header, *data, *data],
        *make_csv_line_rows("null text", CSV_HEADER, None),
        *make_csv_line_rows("only a header", CSV_HEADER),
        *make_csv_line_rows(None, CSV_HEADER, make_csv_line("of no file")),
        {"file_name": "f", "line_no": None, "line": make_csv_line("unnumbered")},
    ]
    report, records, rejects = run_replay(spark, tmp_path, lines)
    assert values(records, "msg_offset", "msg_key") == [(2, None), (8, b"a"), (8, b"a")]
    assert values(rejects, "line_no", "reason") == [(9, "short_line")] * 2
    assert values(report.files, "file_name", "sent") == [("f", 2), ("null text", 1)]


def test_rejected_lines_do_not_count_toward_record_limit(spark, tmp_path):
    sparse_lines = [
        {"file_name": "long", "line_no": index * 700_000, "line": text}
        for index, text in enumerate(
            [
                CSV_HEADER,
                "",
                make_csv_line("1st"),
                "",
                make_csv_line("2nd"),
                make_csv_line("3rd"),
            ]
        )
    ]
    lines = [
        *sparse_lines,
        *make_csv_line_rows("short", CSV_HEADER, make_csv_line("only")),
    ]
    report, records, _ = run_replay(spark, tmp_path, lines, cap=2)
    assert values(records, "msg_key") == [b"1st", b"2nd", b"only"]
    assert values(report.files, "file_name", "sent") == [("long", 2), ("short", 1)]


def test_load_parses_quoted_fields_and_records_rejection_reasons(spark, tmp_path):
    raw_lines = [
        make_csv_line(agent='"A, ""B"""', path=" "),
        make_csv_line(agent='"open'),
        "a,b",
        make_csv_line(time="soon"),
    ]
    store = TableStore(spark, tmp_path)
    load_logs(
        make_df(spark, "csv_lines", make_csv_line_rows("f", CSV_HEADER, *raw_lines)),
        store,
    )
    columns = ("log_date", "bytes_transferred", "user_agent", "request_path")
    assert values(store.read(LOADED_LOGS), *columns) == [
        (date(2026, 3, 7), 12, 'A, "B"', None)
    ]
    assert list(tmp_path.glob("logs/*/log_date=2026-03-07/*.parquet"))
    assert values(store.read(REJECTED_LINES), "line_no", "reason") == [
        (3, "bad_quoting"),
        (4, "short_line"),
        (5, "bad_timestamp"),
    ]


def test_reloading_file_appends_only_new_lines(spark, tmp_path):
    initial_lines = make_csv_line_rows(
        "f", CSV_HEADER, make_csv_line("a"), make_csv_line("a"), "short"
    )
    extended_lines = make_csv_line_rows(
        "f",
        CSV_HEADER,
        make_csv_line("a"),
        make_csv_line("a"),
        "short",
        make_csv_line("b"),
    )
    for lines in (
        initial_lines,
        initial_lines,
        [*extended_lines, *make_csv_line_rows("g", CSV_HEADER, make_csv_line("c"))],
    ):
        load_logs(make_df(spark, "csv_lines", lines), TableStore(spark, tmp_path))
    store = TableStore(spark, tmp_path)
    assert values(store.read(LOADED_LOGS), "source_ip") == ["a", "a", "b", "c"]
    assert values(store.read(REJECTED_LINES), "line") == ["short"]


def test_header_lookup_pushes_down_line_number_filter_without_sorting(spark, data_root):
    plan = physical_plan(
        get_header_lines(read_table(spark, f"{data_root}/sf0.001", "csv_lines"))
    )
    assert "LessThanOrEqual(line_no,1)" in plan and "Sort" not in plan

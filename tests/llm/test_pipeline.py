"""End-to-end tests for the corpus pipeline. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    in_order,
    random_words,
    collect_sorted_tuples,
)
from wardline import session
from wardline.llm.corpus import read_corpus_table, store
from wardline.llm.pieces import tokenizer_path
from wardline.llm.queries import WORD_TOKENIZER

BENCHMARK_ITEM = " ".join(random_words(99, 20))
FOOTER = "Subscribe to our newsletter today"


def text(seed, words_per_line=25):
    words = random_words(seed, 100)
    return "\n".join(
        " ".join(words[n : n + words_per_line]) for n in range(0, 100, words_per_line)
    )


def write_tables(data_dir, rows):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([content for _, content in rows], pa.string()),
        "n_chars": pa.array([len(content or "") for _, content in rows], pa.int64()),
        **dict.fromkeys(["row", "n_removed"], pa.nulls(len(rows), pa.string())),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (10, f"{text(1)}\n{FOOTER}"),
        (11, text(2)),
        (12, text(3)),
        (None, text(4)),
    ]
    removed_by_stage = {
        "quality_rules": [
            *enumerate(EDGE_CASE_TEXTS),
            (20, text(5).replace(" ", "### ")),
        ],
        "line_dedup": [(21, text(2))],
        "jaccard_join": [(22, text(2, words_per_line=10)), (11, text(2))],
        "decontamination": [(23, f"{text(6)} {BENCHMARK_ITEM}")],
    }
    base_rows = [
        (12, f"{FOOTER}!\n{content}") if doc_id == 12 else (doc_id, content)
        for doc_id, content in clean_rows
    ]
    rows = [
        *base_rows,
        *(row for stage_rows in removed_by_stage.values() for row in stage_rows),
    ]
    data_dir = write_tables(tmp_path, rows)

    docs_df = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert docs_df.dtypes == input_dtypes
        assert collect_sorted_tuples(docs_df, "doc_id") == in_order(
            (doc_id,) for doc_id, _ in rows
        )
    assert collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in clean_rows
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(content).ids) for doc_id, content in clean_rows
    ]
    assert (
        collect_sorted_tuples(tokenize(spark, docs_df, data_dir), "doc_id", "token_ids")
        == expected
    )


def test_removes_near_duplicate_with_edits_in_several_lines(spark, tmp_path):
    lines = [random_words(length, length) for length in range(10, 31)]
    edited_lines = [
        replace_random_words(words, n, 1) if n % 2 else words
        for n, words in enumerate(lines)
    ]
    texts = ["\n".join(map(" ".join, version)) for version in (lines, edited_lines)]
    result = corpus_pipeline.run(spark, write_tables(tmp_path, list(enumerate(texts))))
    assert collect_sorted_tuples(result, "doc_id") == [(0,)]


def test_line_dedup_leaves_no_corpus_copy_in_shared_storage(
    spark, tmp_path, monkeypatch
):
    rows = [
        (seed, " ".join(random_words(seed, 2000, vocabulary=10**9)))
        for seed in range(50)
    ]
    data_dir = write_tables(tmp_path, rows)
    shared_dir = tmp_path / "shared"
    other_run_dir = shared_dir / "wardline" / "scratch-of-another-run"
    other_run_dir.mkdir(parents=True)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    monkeypatch.setattr(session, "shared_folder", lambda _: str(shared_dir))
    result = corpus_pipeline.deduplicate_lines(spark, docs_df, data_dir)
    assert collect_sorted_tuples(result, "doc_id", "text") == rows
    remaining_bytes = sum(path.stat().st_size for path in shared_dir.rglob("*.parquet"))
    assert 0 < remaining_bytes < (tmp_path / "documents.parquet").stat().st_size / 10
    assert other_run_dir.exists()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    valid_rows = [
        (None, text(1)),
        (20, " ".join(random_words(2, 60_000))),
        (20, text(3)),
        (20, text(3)),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *valid_rows]
    expected = {"quality_rules": valid_rows, "jaccard_join": rows[:-1]}.get(name, rows)
    data_dir = write_tables(tmp_path, rows)
    result = stage(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).collect()
    assert in_order(row[:1] for row in result) == in_order(row[:1] for row in expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []

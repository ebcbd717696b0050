"""Test the built-in corpus queries on stored tables against reference SQL or a public library."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_sorted_tuples
from tests.support import assert_same_rows
from wardline.llm import queries
from wardline.llm.pieces import tokenizer_path
from wardline.llm.sql import load_corpus_sql

QUERIES_BY_SQL_NAME = {
    "text_counts": queries.quality_cascade,
    "words_outside_repeats": queries.doubling_substring_dedup,
    "shingle_components": queries.skipping_jaccard_join,
    "license_phrases": queries.diagonal_license_scan,
    "deciding_url_rules": queries.boosted_url_filter,
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def read_sorted_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return sorted(zip(*arrow_table.to_pydict().values()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", QUERIES_BY_SQL_NAME)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_corpus_sql(name)).to_arrow_table()
    assert_same_rows(
        QUERIES_BY_SQL_NAME[name](spark, data_dir).select(*expected.column_names),
        expected,
    )


def test_quality_verdicts_match_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    results_by_id = {
        row.doc_id: row for row in queries.quality_cascade(spark, data_dir).collect()
    }
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    for doc_id, quality, toxic in read_sorted_rows(
        data_dir, "labels", "doc_id", "quality", "toxic"
    ):
        if not (toxic or results_by_id[doc_id].base_failed):
            assert results_by_id[doc_id].kept == bool(quality)


def test_token_shards_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in read_sorted_rows(data_dir, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text).ids, queries.END_OF_DOCUMENT_ID], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    result = queries.grammar_token_shards(spark, data_dir)
    assert collect_sorted_tuples(result, *result.columns) == expected


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_sorted_rows(data_dir, "documents", "doc_id", "text"):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    result = queries.prefix_bpe_round_trip(spark, data_dir)
    assert collect_sorted_tuples(result, *result.columns) == expected


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, data_dir
):
    benchmark_items = [
        text for (text,) in read_sorted_rows(data_dir, "benchmark", "text")
    ]
    documents = read_sorted_rows(data_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        (doc_id,)
        for doc_id, text in documents
        if any(item in text for item in benchmark_items)
    }
    contaminated_df = queries.spaced_seed_decontamination(spark, data_dir).where(
        "contaminated"
    )
    flagged_ids = set(collect_sorted_tuples(contaminated_df, "doc_id"))
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(documents)
    )


def test_capture_index_lists_every_page(spark, data_dir):
    pages = read_sorted_rows(data_dir, "pages", "page_id", "html")
    captures = collect_sorted_tuples(
        queries.warc_capture_index(spark, data_dir), "page_id", "payload_bytes"
    )
    assert captures == [(page_id, len(html.encode())) for page_id, html in pages]

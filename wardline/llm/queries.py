"""Predefined queries that apply each corpus operator to a full table in a data directory.

They report counts and digests in place of the texts, ids or files that the operator produces.
Queries that write files use a new workspace in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bpe import encode_texts
from wardline.llm.capture_index import build_capture_index, read_captures
from wardline.llm.corpus import read_corpus_table
from wardline.llm.decontamination import mark_contaminated
from wardline.llm.fuzzy_lines import drop_repeated_lines
from wardline.llm.jaccard import Similarity, similarity_groups
from wardline.llm.licenses import scan_licenses
from wardline.llm.pieces import tokenizer_path
from wardline.llm.quality import evaluate_quality
from wardline.llm.quality_rules import MAX_REPEATED_PERCENT, MEASURES, MIN_WORDS
from wardline.llm.repeated_passages import drop_repeated_passages
from wardline.llm.token_shards import read_token_shards, write_token_shards
from wardline.llm.url_filter import (
    UrlModel,
    UrlRule,
    classify_urls,
    label_by_host_words,
)
from wardline.llm.warc import write_archives
from wardline.session import new_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate similar lines and return each document's remaining text."""
    return drop_repeated_lines(_texts(spark, data_dir))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's basic counts and pass/fail flags."""
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return evaluate_quality(_texts(spark, data_dir)).select(
        "doc_id", *MEASURES, (too_short | repetitive).alias("base_failed"), "kept"
    )


def grammar_token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write compressed token shards, then read them back and summarize each document's tokens."""
    output_dir = new_workspace_path(spark, "token-shards")
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_shards(
        _texts(spark, data_dir), output_dir, tokenizer, END_OF_DOCUMENT_ID
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def doubling_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and hash the remaining words."""
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    remaining_text = F.trim(F.coalesce(normalized_text, F.lit("")))
    return drop_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def spaced_seed_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, allowing for some word substitutions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contaminated(_texts(spark, data_dir), benchmark).drop("text")


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, index them, and return every indexed capture."""
    workspace = new_workspace_path(spark, "warc")
    archive_dir = f"{workspace}/archives"
    index_dir = f"{workspace}/index"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    build_capture_index(spark, archive_dir, index_dir)
    return read_captures(spark, index_dir).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "capture_no", "position"),
    )


def skipping_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity of their three-word shingles."""
    return similarity_groups(
        _texts(spark, data_dir), Similarity(shingle_words=3, min_percent=90)
    )


def diagonal_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    return scan_licenses(_texts(spark, data_dir))


def prefix_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    decimal_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encode_texts(_texts(spark, data_dir), tokenizer, with_decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def boosted_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a boosted tree model.

    The model is trained on labels derived from hostname keywords.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, UrlModel.fit(label_by_host_words(pages)), URL_RULES
    ).drop("url")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

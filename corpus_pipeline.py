"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last preserve their input columns, regardless of column names. Texts of any length are processed
without truncation, and empty input produces empty output.

The first stage drops null and empty texts; the others keep them, and they yield no tokens. A null
`doc_id` sorts last, and rows with the same id are not assumed to be duplicates. Duplicate rows are
treated identically until near-duplicate removal keeps one. Nulls in other columns have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bpe import encode_texts
from wardline.llm.corpus import read_corpus_table, store, unpack_documents
from wardline.llm.decontamination import drop_contaminated
from wardline.llm.fuzzy_lines import drop_repeated_lines
from wardline.llm.jaccard import Similarity, drop_near_duplicates
from wardline.llm.pieces import tokenizer_path
from wardline.llm.quality import drop_low_quality
from wardline.llm.queries import WORD_TOKENIZER


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents whose lines were all removed.

    If an `n_chars` column exists, it is recomputed for the modified documents.
    """
    # Pack the input columns into a struct so the operator's count columns cannot overwrite them.
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", row_struct))
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("row.n_chars")
        )
    return unpack_documents(
        deduped_df.where("n_removed = 0 OR n_removed < n_lines"), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group (Jaccard >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in the data directory."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, the `decoded` text and `n_tokens` for each row."""
    texts_df = docs.select("doc_id", "text")
    encoded_df = encode_texts(
        texts_df, tokenizer_path(WORD_TOKENIZER), with_decoded=True
    )
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

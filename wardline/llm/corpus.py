"""Helpers for reading corpus tables, keying documents and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import (
    materialize_with_metrics,
    scratch_workspace,
    session_settings,
)
from wardline.sources.tables import table_path

_MAX_ID = 2**63 - 1
# Maximum rows in the prefilter bitmap (one 64-bit word each), regardless of corpus size.
_PREFILTER_ROWS = 2**18

_STEP_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A materialized step no longer needs its shuffle files, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Plain encoding is fast to write and scan, and small row groups bound the input size per task.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `pages` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Return the composite key `doc` (`id`, `text_hash`), used to identify and sort documents.

    Rows with the same id but different text are distinct documents, while duplicate rows share a
    key. Null ids sort last.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return the `doc` key and all columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_documents(rows: DataFrame, **results: Column | str) -> DataFrame:
    """Flatten the `row` struct, adding `results` as columns or overwriting same-named ones."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    for name, result in results.items():
        columns[name] = (F.col(result) if isinstance(result, str) else result).alias(
            name
        )
    return rows.select(*columns.values())


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` by writing them to the shared folder and reading them back.

    This limits recomputation after executor loss to one step. Spark's skew join optimization also
    requires that neither side come directly from an aggregation, so materialize those inputs first.
    """
    return store_and_count(rows)[0]


def store_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `store`, but also return the row count."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        materialized_df, metrics = materialize_with_metrics(
            rows, as_table=True, count=F.count("*")
        )
    return materialized_df, metrics["count"]


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `store`, but delete the files when the context exits.

    Use this for corpus-sized intermediate tables, to free disk space for later steps.
    """
    spark = rows.sparkSession
    with scratch_workspace(spark) as path:
        with session_settings(spark, _STEP_SETTINGS):
            rows.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all `rows` whose `key` is in `keys_df`, plus possible false positives.

    The keys are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so `rows` is not
    shuffled. Use this before a selective join on many wide rows. The false positive rate grows
    with the number of keys.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(_PREFILTER_ROWS))
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("_place")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_place")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bitmap_df), is_set, "left_semi")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

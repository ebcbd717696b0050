"""Joins and running totals for skewed data, where one key has a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wardline.session import materialize_with_metrics

# Session config key for the maximum size of a lookup table that can be broadcast.
BROADCAST_BYTES_SETTING = "spark.wardline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BUCKETS = 2**15
_ROWS_PER_SALT = 1_000_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key and a size estimate, for joins to much larger tables."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def build(cls, table: DataFrame, as_table: bool = False) -> Self:
        """Materialize `table` and estimate its size in the same pass."""
        materialized, metrics = materialize_with_metrics(
            table, as_table, size=F.sum(estimate_row_bytes(table))
        )
        return cls(materialized, metrics["size"] or 0)

    @classmethod
    def measure(cls, table: DataFrame) -> Self:
        """Estimate the size of a table that is cheap to recompute, without materializing it."""
        return cls(table, table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0)

    def renamed(self, **renames: str) -> Self:
        """Return a lookup with columns renamed, given as old=new."""
        return type(self)(self.table.withColumnsRenamed(renames), self.size_bytes)

    def where(self, condition: Column | str) -> Self:
        """Filter the lookup, keeping the unfiltered size as an upper bound."""
        return type(self)(self.table.where(condition), self.size_bytes)

    def attach(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this table to `rows`, using a broadcast join if it is small, else a salted join."""
        limit = rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        if self.size_bytes <= int(limit):
            return rows.join(F.broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, how)


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the memory in bytes that each row of `table` uses in a hash table."""
    size = F.lit(32 + 16 * len(table.columns))
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in `rows` to spread them across tasks.

    Keys are counted in `_BUCKETS` hash buckets, which bounds both the shuffle that detects skew
    and the broadcast list of hot buckets. Only `lookup` rows in hot buckets are replicated.

    Each row's salt is derived from its input partition ID. This spreads even exact duplicates
    and, unlike a random salt, is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).alias("_bucket")
    counts, metrics = materialize_with_metrics(
        rows.groupBy(bucket).count(), total=F.sum("count")
    )
    target_rows = max(rows_per_salt, 2 * (metrics["total"] or 0) // _BUCKETS)
    hot_buckets = counts.where(F.col("count") > target_rows).select(
        "_bucket", F.ceil(F.col("count") / target_rows).alias("_salts")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.select("*", bucket).join(
            F.broadcast(hot_buckets), "_bucket", "left"
        )
        return bucketed.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id()), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    joined = add_salt(rows, row_salt).join(
        add_salt(lookup, exploded_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` per `keys`, including the current row.

    Rows are ordered by ascending `blocks`, listed from coarse to fine, then by `order` within each
    block. Each block is sorted and summed independently, then offset by the total of the preceding
    blocks, so no single task processes all rows of a key. `rows` is read twice.
    """
    block_cols = [f"_place_{level}" for level in range(len(blocks))]
    block_exprs = [block.alias(col_name) for block, col_name in zip(blocks, block_cols)]
    keyed_rows = rows.withColumn("_block", F.struct(*keys, *block_exprs))
    window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(F.coalesce(value, F.lit(0)))
    partial_sums = keyed_rows.withColumn(name, total.over(window))
    if not blocks:
        return partial_sums.drop("_block")
    block_offsets = with_running_total(
        keyed_rows.groupBy("_block")
        .agg(total.alias("_total"))
        .select("_block.*", "_total"),
        "_so_far",
        F.col("_total"),
        keys=keys,
        blocks=[F.col(col_name) for col_name in block_cols[:-1]],
        order=block_cols[-1:],
    ).select(
        F.struct(*keys, *block_cols).alias("_block"),
        F.expr("_so_far - _total AS _lift"),
    )
    running_total = (F.col(name) + F.col("_lift")).alias(name)
    return partial_sums.join(block_offsets, "_block").select(
        *rows.columns, running_total
    )

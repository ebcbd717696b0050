"""Read CSV exports into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.skew import Lookup
from wardline.session import materialize

_SPLIT_KEY = ("file_name", "split_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` as rows of file_name, line_no (1-based) and line.

    Large files are read once, in parallel splits, and materialized. Each line number is the line's
    position in its split plus the line count of preceding splits, which avoids shuffling or
    sorting the text. Only line feeds terminate a line; carriage returns are preserved.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "make_valid_utf8(value) AS line",
        )
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(*_SPLIT_KEY, (last_line_no - F.col("last_read")).alias("shift"))
    )
    lines_with_offsets = Lookup.build(split_offsets).attach(lines, _SPLIT_KEY)
    return lines_with_offsets.selectExpr(
        "file_name", "read_order + shift AS line_no", "line"
    )

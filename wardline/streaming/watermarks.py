"""Watermark helpers that tolerate sensor clock skew."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import add_seconds

WATERMARK_COLUMN = "ages_from"


def format_watermark_delay(delay: timedelta) -> str:
    """Format `delay` as an interval string for `withWatermark`."""
    return f"{delay // timedelta(milliseconds=1)} milliseconds"


def with_watermark_column(
    df: DataFrame, time_col: str, delay: timedelta, arrival_col: str
) -> DataFrame:
    """Add a watermarked `WATERMARK_COLUMN` so aggregations grouped by it evict expired state.

    The column copies `time_col` when the timestamp is valid. A timestamp more than `delay` after
    `arrival_col` or the current time would make all other rows late, and one at or before the Unix
    epoch would be late from the start. These rows get a null instead: they are still aggregated,
    but their state is never evicted.
    """
    max_valid_time = add_seconds(
        F.least(arrival_col, F.current_timestamp()), int(delay.total_seconds())
    )
    is_valid_time = (F.unix_seconds(time_col) > 0) & (F.col(time_col) <= max_valid_time)
    timestamped_df = df.withColumn(
        WATERMARK_COLUMN, F.when(is_valid_time, F.col(time_col))
    )
    return timestamped_df.withWatermark(WATERMARK_COLUMN, format_watermark_delay(delay))

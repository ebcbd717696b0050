"""Pushdown predicates that prune partitions, files and pages that cannot match a later join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from wardline.functions.times import utc_date

# Above this limit, values are merged into ranges. The scan reads more, but the join result is
# unchanged.
MAX_LISTED_VALUES = 256
# Above this limit, ranges cost more to compile and evaluate than they save.
_MAX_RANGES = 32

# Progressively coarser groupings of adjacent values. The last of each stays within `_MAX_RANGES`.
_DROPPED_DAY_BITS = (5, 8, 12, 27)
_PREFIX_LENGTHS = (9, 6, 3, 0)

_NULL_DATE_SENTINEL = "DATE'0001-01-01'"


def partition_date(timestamp: Column | str) -> Column:
    """Return the UTC partition date for `timestamp`, or the sentinel 0001-01-01 if it is null."""
    return F.coalesce(utc_date(timestamp), F.expr(_NULL_DATE_SENTINEL))


def may_match(keys: DataFrame, column: str) -> Column:
    """Build a predicate on `column` that matches a superset of its non-null values in `keys`.

    Low-cardinality keys are listed individually. Otherwise they are grouped into ranges of nearby
    dates or of strings with a common prefix, such as addresses in one network, so an outlier does
    not widen any other range.
    """
    is_date = keys.schema[column].dataType == DateType()
    # Use epoch days: faulty clocks can produce dates beyond Python's maximum year of 9999.
    value = F.unix_date(column) if is_date else F.col(column)
    if is_date:
        coarse_keys = [F.shiftright(value, bits) for bits in _DROPPED_DAY_BITS]
    else:
        coarse_keys = [F.substring(value, 1, length) for length in _PREFIX_LENGTHS]

    def to_literal(bound: object) -> Column:
        return F.date_from_unix_date(F.lit(bound)) if is_date else F.lit(bound)

    def in_range(low: object, high: object) -> Column:
        if low == high:
            return F.col(column) == to_literal(low)
        return F.col(column).between(to_literal(low), to_literal(high))

    for group_key, max_groups in [
        (value, MAX_LISTED_VALUES),
        *((key, _MAX_RANGES) for key in coarse_keys),
    ]:
        bounds = (
            keys.where(value.isNotNull())
            .groupBy(group_key)
            .agg(F.min(value), F.max(value))
        )
        ranges = bounds.limit(max_groups + 1).collect()
        if len(ranges) <= max_groups:
            break
    # Range predicates enable page skipping. The IN check short-circuits them for most
    # non-matching rows.
    in_any_group = group_key.isin([group_value for group_value, _, _ in ranges])
    return in_any_group & _any_of([in_range(low, high) for _, low, high in ranges])


def _any_of(conditions: list[Column]) -> Column:
    """Combine `conditions` into a balanced OR tree.

    Parquet skips pages using each OR term, whereas for IN it uses only the overall min/max range.
    """
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])

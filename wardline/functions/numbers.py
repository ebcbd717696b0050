"""Integer parsing and arithmetic that handle malformed input and overflow safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_MIN = -(2**63)
_BIGINT_MAX = 2**63 - 1
_UINT32_RANGE = 2**32


def read_bigint(text: Column) -> Column:
    """Parse a bigint with optional sign and whitespace padding; null if invalid or out of range."""
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*\z"), text.try_cast("bigint"))


def exact_sum(value: Column) -> Column:
    """Sum bigints into a decimal so that large values can't overflow and suppress an alert.

    The upper and lower 32 bits are summed separately, which is much faster than summing decimals.
    """
    upper = F.sum(F.call_function("div", value, F.lit(_UINT32_RANGE)))
    lower = F.sum(value % _UINT32_RANGE)
    return (upper.cast("decimal(19,0)") * _UINT32_RANGE + lower).cast("decimal(38,0)")


def clamp_to_bigint(total: Column) -> Column:
    """Clamp an exact total to the bigint range, preserving nulls."""
    return (
        F.when(total > _BIGINT_MAX, _BIGINT_MAX)
        .when(total < _BIGINT_MIN, _BIGINT_MIN)
        .otherwise(total.try_cast("bigint"))
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide `value` by `divisor`, staying exact beyond a double's 53-bit precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))

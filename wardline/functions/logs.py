"""Column expressions that interpret log fields for the detectors."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.numbers import read_bigint
from wardline.functions.patterns import contains_match
from wardline.rules import RuleFamily


def is_blocked() -> Column:
    """Check whether the row's action is exactly `blocked`; other spellings don't match."""
    return F.col("action") == "blocked"


def is_allowed() -> Column:
    return F.col("action") == "allowed"


def byte_count() -> Column:
    """Parse `bytes_transferred` as a bigint, returning null if it is invalid."""
    return read_bigint(F.col("bytes_transferred"))


def is_threat() -> Column:
    """Return true for rows labelled suspicious or malicious, false for benign, otherwise null."""
    label = F.col("threat_label")
    return F.when(label.isin("suspicious", "malicious"), True).when(
        label == "benign", False
    )


def matches_family(family: RuleFamily) -> Column:
    """Check whether any rule in the family matches its field; null if the field is null."""
    return contains_match(F.col(family.field), family.patterns, family.ignore_case)


def matches_any_family(families: Sequence[RuleFamily]) -> Column:
    """Check whether the row triggers at least one pattern alert; never null."""
    return reduce(or_, map(matches_family, families), F.lit(False)).eqNullSafe(True)


def matched_types(families: Sequence[RuleFamily]) -> list[Column]:
    """Return one column per family: its alert type if the row matches, otherwise null."""
    return [F.when(matches_family(family), family.alert_type) for family in families]

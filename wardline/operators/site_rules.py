"""Detection with user-defined site rules, configured in a table instead of code.

Java's regex engine recurses on each repetition of a group, so an attacker can send a field long
enough to overflow any stack and crash the executor. For such fields, rules with a repeated group
fall back to Python's `regex` engine, which keeps its state on the heap.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.functions.alerts import severity_of_weight, weight
from wardline.functions.evaluation import pushdown_barrier
from wardline.functions.patterns import IGNORE_CASE, contains_match
from wardline.operators.skew import Lookup, with_running_total
from wardline.rules import SEVERITY_WEIGHTS
from wardline.schema import TEXT_FIELDS
from wardline.session import materialize

logger = logging.getLogger(__name__)

# Rules are inlined as literals in the query plan, so each task compiles a pattern only once.
# Longer rule lists are batched over several scans to keep each plan small.
RULES_PER_SCAN = 200

_SCORES_PER_BLOCK = 2**16

_REPEATED_GROUP = re.compile(r"\)\s*[*+{]")
# Safe limit on field bytes times pattern groups for the JVM's default 1 MiB stack.
_SAFE_DEPTH = 500


@dataclass(frozen=True)
class SiteRule:
    """A validated rule; `weight` encodes its severity."""

    rule_id: int
    alert_type: str
    field: str
    pattern: str
    weight: int

    def matches(self) -> Column:
        """Match the pattern in the JVM, skipping oversized fields if it repeats a group."""
        base_pattern = self.pattern.removeprefix(IGNORE_CASE)
        is_match = contains_match(
            F.col(self.field), [base_pattern], ignore_case=base_pattern != self.pattern
        )
        return (
            F.when(~self.is_too_long(), is_match) if self.repeats_a_group else is_match
        )

    def matches_too_long(self) -> Column:
        """Match the pattern in a Python UDF if the field `is_too_long`, without truncating it."""
        compiled = _compile_in_python(self.pattern)
        search = F.udf(
            lambda text: bool(text and compiled.search(text)), "boolean", useArrow=True
        )
        return search(F.when(self.is_too_long(), F.col(self.field)))

    @property
    def repeats_a_group(self) -> bool:
        return bool(_REPEATED_GROUP.search(self.pattern))

    def is_too_long(self) -> Column:
        return F.octet_length(self.field) > _SAFE_DEPTH // self.pattern.count(")")


@dataclass(frozen=True)
class CheckedRules:
    """Validation result for enabled rules: the valid rules, and errors by rule ID for the rest."""

    usable: list[SiteRule]
    problems: dict[int, str]


def validate_rules(rules: DataFrame) -> CheckedRules:
    """Validate the enabled rules in a rule table, reporting invalid ones instead of raising."""
    result = CheckedRules([], {})
    for row in rules.where("enabled").toLocalIterator():
        error = _get_validation_error(rules.sparkSession, row)
        if error:
            logger.warning("site rule %d is skipped: %s", row.rule_id, error)
            result.problems[row.rule_id] = error
        else:
            rule_weight = SEVERITY_WEIGHTS.get(row.severity, SEVERITY_WEIGHTS["low"])
            rule = SiteRule(
                row.rule_id, row.alert_type, row.target_field, row.pattern, rule_weight
            )
            result.usable.append(rule)
    result.usable.sort(key=lambda rule: rule.rule_id)
    return result


def apply_site_rules(
    logs: DataFrame, rules: Sequence[SiteRule], rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Return one alert per log row and alert type, with matching rule IDs and highest severity."""
    scans = []
    for start in range(0, max(len(rules), 1), rules_per_scan):
        rule_batch = rules[start : start + rules_per_scan]
        scans.append(_match_rules(logs, rule_batch, SiteRule.matches))
        if fallback_rules := [rule for rule in rule_batch if rule.repeats_a_group]:
            long_rows = logs.where(
                F.array_max(F.array(*map(SiteRule.is_too_long, fallback_rules)))
            )
            scans.append(
                _match_rules(long_rows, fallback_rules, SiteRule.matches_too_long)
            )
    hits = reduce(DataFrame.union, scans)
    if len(scans) > 1:
        hits = hits.groupBy("log_id", "alert_type", "source_ip", "event_time").agg(
            F.max("weight").alias("weight"),
            F.flatten(F.collect_list("ids")).alias("ids"),
        )
    return hits.select(
        "log_id",
        "alert_type",
        severity_of_weight(F.col("weight")).alias("severity"),
        F.sort_array("ids").alias("rule_ids"),
        "source_ip",
        "event_time",
    )


def rescore(built_in_alerts: DataFrame, added_alerts: DataFrame) -> DataFrame:
    """Return each source IP's score and rank before and after including `added_alerts`."""
    weighted_alerts = [
        alerts.select(
            "source_ip", weight().alias("weight"), F.lit(is_added).alias("added")
        )
        for is_added, alerts in ((False, built_in_alerts), (True, added_alerts))
    ]
    scores = materialize(
        weighted_alerts[0]
        .union(weighted_alerts[1])
        .where("source_ip IS NOT NULL")
        .groupBy(F.col("source_ip").alias("ip_source"))
        .agg(
            F.sum(F.when(~F.col("added"), F.col("weight"))).alias("old_score"),
            F.sum("weight").alias("new_score"),
            F.count_if("added").alias("added_alerts"),
        )
    )
    ranks = _build_rank_lookup(scores)
    for kind in ("old", "new"):
        lookup = ranks.where(F.col("kind") == kind).renamed(
            score=f"{kind}_score", rank=f"{kind}_rank"
        )
        scores = lookup.attach(scores, [f"{kind}_score"], "left").drop("kind")
    return scores.select(
        "ip_source", "old_score", "new_score", "added_alerts", "old_rank", "new_rank"
    )


def _build_rank_lookup(scores: DataFrame) -> Lookup:
    """Derive ranks from the number of IPs per score, which avoids sorting the IPs."""
    score_counts = (
        scores.selectExpr(
            "stack(2, 'old', old_score, 'new', new_score) AS (kind, score)"
        )
        .where("score IS NOT NULL")
        .groupBy("kind", "score")
        .agg(F.count("*").alias("holders"))
    )
    cumulative_counts = with_running_total(
        score_counts,
        "at_least_as_high",
        F.col("holders"),
        keys=["kind"],
        blocks=[F.floor(-F.col("score") / _SCORES_PER_BLOCK)],
        order=[F.desc("score")],
    )
    ranks = cumulative_counts.selectExpr(
        "kind", "score", "at_least_as_high - holders + 1 AS rank"
    )
    return Lookup.build(ranks)


def _get_validation_error(spark: SparkSession, rule: Row) -> str | None:
    if rule.target_field not in TEXT_FIELDS:
        return f"{rule.target_field!r} is not a text field of the logs"
    if rule.pattern is None:
        return "it has no pattern"
    try:
        # Validate with the JVM engine that will run the pattern; Python's regex dialect differs.
        getattr(spark._jvm, "java.util.regex.Pattern").compile(rule.pattern)
    except IllegalArgumentException as error:
        return f"its pattern is malformed: {str(error).splitlines()[0]}"
    if _REPEATED_GROUP.search(rule.pattern):
        try:
            _compile_in_python(rule.pattern)
        except regex.error as error:
            return f"it repeats a group in syntax that only Java reads: {error}"
    return None


def _compile_in_python(pattern: str) -> regex.Pattern:
    """Compile with ASCII-only classes such as \\w, as in Java, unless a Unicode category is used."""
    return regex.compile(
        pattern, regex.UNICODE if "\\p" in pattern.lower() else regex.ASCII
    )


def _match_rules(
    logs: DataFrame, rules: Sequence[SiteRule], match_fn: Callable[[SiteRule], Column]
) -> DataFrame:
    """Evaluate `rules`, grouping matches by alert type within each row to avoid a shuffle."""
    rule_structs = F.arrays_zip(
        F.lit([rule.alert_type for rule in rules])
        .cast("array<string>")
        .alias("alert_type"),
        F.lit([rule.weight for rule in rules]).cast("array<int>").alias("weight"),
        F.lit([rule.rule_id for rule in rules]).cast("array<bigint>").alias("rule_id"),
    )
    match_flags = F.array(*map(match_fn, rules)).cast("array<boolean>")
    type_matches = F.filter(
        "matching", lambda rule: rule["alert_type"] == F.col("alert_type")
    )
    return (
        logs.withColumn("found", pushdown_barrier(match_flags))
        .where(F.array_contains("found", True))
        .withColumn("matching", F.filter(rule_structs, lambda _, i: F.col("found")[i]))
        .withColumn("alert_type", F.explode(F.array_distinct("matching.alert_type")))
        .withColumn("matching", type_matches)
        .selectExpr(
            "log_id",
            "alert_type",
            "source_ip",
            "timestamp AS event_time",
            "array_max(matching.weight) AS weight",
            "matching.rule_id AS ids",
        )
    )

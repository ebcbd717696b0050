"""Map IP addresses to known networks by longest-prefix match."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.addresses import (
    ipv4_number,
    network_prefix,
    range_length,
    cidr_to_number,
)
from wardline.functions.evaluation import pushdown_barrier
from wardline.operators.skew import Lookup, estimate_row_bytes
from wardline.session import materialize_with_metrics


class NetworkLookup:
    """Lookup over the valid IPv4 ranges in a table with `cidr` and `network_name` columns.

    Each address is exploded into one candidate per prefix length in use (at most 33), which turns
    the range join into an equi-join.
    """

    def __init__(self, ranges: DataFrame) -> None:
        cidr = F.col("cidr")
        prefixes = (
            ranges.withColumn("length", range_length(cidr))
            .where("length IS NOT NULL")
            .groupBy(
                "length",
                network_prefix(cidr_to_number(cidr), F.col("length")).alias("prefix"),
            )
            .agg(F.min("network_name").alias("network_name"))
        )
        prefixes, metrics = materialize_with_metrics(
            prefixes,
            size=F.sum(estimate_row_bytes(prefixes)),
            lengths=F.collect_set("length"),
        )
        self._prefixes = Lookup(prefixes, metrics["size"] or 0)
        self._lengths = sorted(metrics["lengths"] or [])

    @classmethod
    def trusted(cls, ranges: DataFrame) -> Self:
        """Build a lookup from only the allowlisted ranges."""
        return cls(ranges.where("trusted"))

    def name_owners(self, df: DataFrame, ip_column: str) -> DataFrame:
        """Add the `network_name` of the longest-prefix match for `ip_column`.

        Rows in `df` must be distinct. Ties resolve to the lexicographically smallest name. The
        name is null for unmatched or non-IPv4 addresses.
        """
        candidates = (
            df.withColumn("number", pushdown_barrier(ipv4_number(F.col(ip_column))))
            .withColumn(
                "length", F.explode_outer(F.lit(self._lengths).cast("array<int>"))
            )
            .withColumn("prefix", network_prefix(F.col("number"), F.col("length")))
        )
        matched_length = F.when(F.isnotnull("network_name"), F.col("length"))
        # Always keep the shortest-prefix candidate so that unmatched addresses still have a row.
        is_match_or_fallback = matched_length.isNotNull() | F.col("length").eqNullSafe(
            min(self._lengths, default=None)
        )
        return (
            self._prefixes.attach(candidates, ["length", "prefix"], "left")
            .where(is_match_or_fallback)
            .groupBy(*df.columns)
            .agg(F.max_by("network_name", matched_length).alias("network_name"))
        )


def aggregate_scores_by_network(
    scores: DataFrame, networks: NetworkLookup
) -> DataFrame:
    """Aggregate scores by network, counting each address once under its most specific network."""
    addresses = scores.select("ip_source", "threat_score", "alert_count")
    return (
        networks.name_owners(addresses, "ip_source")
        .groupBy("network_name")
        .agg(
            F.count("*").alias("addresses"),
            F.sum("threat_score").alias("threat_score"),
            F.sum("alert_count").alias("alert_count"),
            F.max("threat_score").alias("max_score"),
        )
    )

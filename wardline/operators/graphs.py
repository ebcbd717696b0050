"""Graph algorithms for attack campaigns, lateral movement and risk propagation.

Each algorithm runs iterative joins. Every iteration is materialized to shared storage, so losing
an executor recomputes at most one iteration. Only the aggregate metrics that control the loop are
collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.logs import is_allowed
from wardline.operators.breaches import get_connection_outcomes, find_breaches
from wardline.operators.detectors import find_pattern_matches
from wardline.operators.skew import Lookup, estimate_row_bytes
from wardline.rules import PATH_FAMILIES
from wardline.session import (
    cached,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)

_EDGES_PER_SHARD = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its connected component.

    Edges must point from a `high` node to a smaller `low` node. Each node's parent is its smallest
    neighbour. An iteration redirects the parent edge to the grandparent, and all other edges to
    their endpoints' parents (Liu and Tarjan, 2019). Long paths halve in each iteration, until
    every component is a star rooted at its smallest node.
    """
    changed = True
    while changed:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("parent"))
        parents = Lookup.build(min_neighbours, as_table=True)
        edges_with_parents = parents.renamed(high="low", parent="low_parent").attach(
            parents.attach(edges, ["high"]), ["low"], "left"
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("low_parent", "low")
        edges, metrics = materialize_with_metrics(
            edges_with_parents.groupBy(
                F.greatest(new_src, new_dst).alias("new_high"),
                F.least(new_src, new_dst).alias("new_low"),
            ).agg(F.expr("bool_or(low != parent OR low_parent IS NOT NULL) AS moved")),
            as_table=True,
            moved=F.bool_or("moved"),
        )
        edges = edges.where("new_high != new_low").selectExpr(
            "new_high AS high", "new_low AS low"
        )
        changed = metrics["moved"]
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges)


def attack_campaigns(logs: DataFrame, max_senders: int = 5) -> DataFrame:
    """Group sources that are linked, directly or transitively, by a shared rare attack path.

    A path is rare if 2 to `max_senders` sources sent it. Linking each sender to the path's minimum
    `source_ip` gives the same connected components as linking all pairs.
    """
    path_senders = materialize(
        find_pattern_matches(logs.where("source_ip IS NOT NULL"), PATH_FAMILIES)
        .select("request_path", "source_ip")
        .distinct()
    )
    rare_paths = Lookup.build(
        path_senders.groupBy("request_path")
        .agg(F.min("source_ip").alias("low"), F.count("*").alias("senders"))
        .where(F.col("senders").between(2, max_senders))
    )
    edges = rare_paths.attach(path_senders, ["request_path"]).where("source_ip != low")
    members = connected_components(
        materialize(edges.selectExpr("source_ip AS high", "low"))
    )
    path_counts = rare_paths.table.groupBy(F.col("low").alias("node")).count()
    campaign_stats = (
        members.join(path_counts, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("members"), F.sum("count").alias("shared_paths"))
    )
    return (
        Lookup.build(campaign_stats)
        .attach(members, ["component"])
        .selectExpr(
            "node AS source_ip", "component AS campaign", "members", "shared_paths"
        )
    )


def lateral_movement(logs: DataFrame) -> DataFrame:
    """Find hosts exposed by a breach, directly or through time-ordered allowed SSH connections.

    Each iteration expands only the frontier: hosts that the previous iteration newly exposed or
    gave an earlier exposure time.
    """
    ssh_logs = logs.where(is_allowed() & (F.col("protocol") == "SSH")).selectExpr(
        "source_ip AS host_ip", "dest_ip", "timestamp"
    )
    breached_hosts = (
        find_breaches(get_connection_outcomes(logs))
        .groupBy(F.col("dest_ip").alias("host_ip"))
        .agg(F.min("success_time").alias("exposed_at"))
        .selectExpr("*", "exposed_at AS breached_at", "true AS moved")
    )
    ssh_edges, (exposed_hosts, frontier) = run_concurrently(
        logs.sparkSession,
        [
            lambda: materialize(ssh_logs.dropna().distinct()),
            lambda: _with_frontier(breached_hosts),
        ],
    )
    while frontier.size_bytes:
        reached_hosts = (
            frontier.attach(ssh_edges, ["host_ip"])
            .where("timestamp > exposed_at")
            .selectExpr("dest_ip AS host_ip", "timestamp AS reached_at")
        )
        exposed_at = F.min("exposed_at")
        reached_at = F.min("reached_at")
        exposed_hosts, frontier = _with_frontier(
            exposed_hosts.unionByName(reached_hosts, allowMissingColumns=True)
            .groupBy("host_ip")
            .agg(
                F.least(exposed_at, reached_at).alias("exposed_at"),
                F.min("breached_at").alias("breached_at"),
                (exposed_at.isNull() | (reached_at < exposed_at)).alias("moved"),
            )
        )
    return exposed_hosts.selectExpr(
        "host_ip", "exposed_at", "breached_at <=> exposed_at AS breached"
    )


def compute_host_risk(
    logs: DataFrame,
    scores: DataFrame,
    passes: int = 10,
    damping: float = 0.85,
    edges_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Run personalized PageRank over allowed connections, weighting restarts by threat score.

    Edges are partitioned once and cached, so each iteration shuffles only one value per host.
    The edges of high-degree hosts are salted across several shards to reduce skew.
    """
    edges = materialize(
        logs.where(is_allowed() & (F.col("source_ip") != F.col("dest_ip")))
        .selectExpr("source_ip AS host_ip", "dest_ip")
        .distinct()
    )
    hosts = _build_vertices(edges, scores).withColumn(
        "shards", F.ceil(F.col("degree") / edges_per_shard)
    )
    hosts, host_metrics = materialize_with_metrics(
        hosts,
        score=F.sum("threat_score"),
        sharded_size=F.sum(F.when(F.col("shards") > 1, estimate_row_bytes(hosts))),
    )
    if not host_metrics["score"]:
        return hosts.selectExpr("host_ip", "threat_score", "0D AS risk").limit(0)

    sharded_hosts = Lookup(hosts.where("shards > 1"), host_metrics["sharded_size"] or 0)
    salted_edges = sharded_hosts.attach(edges, ["host_ip"], "left").selectExpr(
        "host_ip", "pmod(xxhash64(dest_ip), coalesce(shards, 1)) AS shard", "dest_ip"
    )
    score_share = F.col("threat_score") / host_metrics["score"]
    risks = hosts.withColumn("risk", score_share)
    with cached(salted_edges.repartition("host_ip", "shard")) as salted_edges:
        for _ in range(passes):
            outflows = risks.where("degree > 0 AND risk > 0").selectExpr(
                "host_ip",
                "explode(sequence(0, shards - 1)) AS shard",
                "risk / degree AS received",
            )
            inflows = salted_edges.join(
                outflows.hint("shuffle_hash"), ["host_ip", "shard"]
            )
            risks, flow_metrics = materialize_with_metrics(
                inflows.selectExpr("dest_ip AS host_ip", "received")
                .unionByName(
                    hosts.selectExpr("*", "0D AS received"), allowMissingColumns=True
                )
                .groupBy("host_ip")
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in (*hosts.columns[1:], "received")
                    ]
                ),
                received=F.sum("received"),
            )
            # Rank held by dangling nodes (no outgoing edges) is also redistributed by score share.
            restart_mass = 1 - damping * flow_metrics["received"]
            risks = risks.withColumn(
                "risk", restart_mass * score_share + damping * F.col("received")
            )
    return risks.select("host_ip", "threat_score", "risk")


def _with_frontier(exposed_hosts: DataFrame) -> tuple[DataFrame, Lookup]:
    frontier_bytes = F.sum(F.when(F.col("moved"), estimate_row_bytes(exposed_hosts)))
    exposed_hosts, metrics = materialize_with_metrics(
        exposed_hosts, size=frontier_bytes
    )
    frontier = exposed_hosts.where("moved").select("host_ip", "exposed_at")
    return exposed_hosts, Lookup(frontier, metrics["size"] or 0)


def _build_vertices(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Return all edge endpoints and scored addresses, with their threat score and out-degree."""
    endpoints = edges.selectExpr("stack(2, host_ip, 0L, 1L, dest_ip, 0L, 0L)")
    return (
        scores.selectExpr("ip_source AS host_ip", "threat_score", "0L AS degree")
        .union(endpoints)
        .groupBy("host_ip")
        .agg(
            F.sum("threat_score").alias("threat_score"), F.sum("degree").alias("degree")
        )
    )

"""Find scanners that request similar paths with a MinHash set-similarity join (Broder, 1997).

Sources with identical path sets are grouped first, so those pairs are never missed. Other sets
become candidates only if they share an LSH bucket and their full signatures give a high enough
similarity estimate. Candidates are then verified exactly. This avoids comparing paths for scanners
that merely use the same wordlist, and no set is ever collected into a single row or task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.detectors import find_pattern_matches
from wardline.operators.skew import Lookup
from wardline.rules import TOOLS
from wardline.session import materialize

# False negative rate for a pair exactly at the threshold. It drops quickly as similarity rises.
MISS_RATE = 0.01

# Skewed join keys are split into tiles of about this many rows to spread them across tasks.
_ROWS_PER_TILE = 1000
_BANDS = 160
# Each band is packed into one integer, using the same number of low bits from each hash.
_BAND_BITS = 60
_MAX_HASHES_PER_BAND = 10


def similar_scanners(
    logs: DataFrame, min_similarity: float = 0.5, min_paths: int = 10
) -> DataFrame:
    """Return pairs of attack-tool sources whose path sets meet the Jaccard similarity threshold.

    Metrics for returned pairs are exact; see `MISS_RATE` for the chance of missing a pair.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    source_paths = materialize(
        find_pattern_matches(logs, [TOOLS])
        .selectExpr("source_ip", "request_path AS path")
        .dropna()
        .distinct()
    )
    members = _group_sources_by_set(source_paths, min_paths)
    unique_sets = members.table.where("source_ip = set_id").select(
        "source_ip", "set_id", "size"
    )
    paths = (
        Lookup(unique_sets, members.size_bytes)
        .attach(source_paths, ["source_ip"])
        .drop("source_ip")
    )

    scored_pairs = _count_common_paths(
        materialize(find_candidate_pairs(paths, min_similarity)), paths
    )
    identical_pairs = members.table.where(
        "source_ip = set_id AND sources > 1"
    ).selectExpr("set_id", "set_id", "size", "1D")
    pairs = scored_pairs.where(F.col("similarity") >= min_similarity).union(
        identical_pairs
    )
    return _expand_to_source_pairs(pairs, members.table)


def find_candidate_pairs(paths: DataFrame, min_similarity: float) -> DataFrame:
    """Return LSH candidate pairs (`small`, `large`) from rows of `set_id`, `size` and `path`."""
    num_bands, num_hashes = _choose_lsh_params(min_similarity)
    bits = _BAND_BITS // num_hashes
    bucket_expr = " | ".join(
        f"shiftleft(min(xxhash64(seeded, {n})) & {2**bits - 1}, {n * bits})"
        for n in range(num_hashes)
    )
    band_buckets = materialize(
        paths.select("set_id", "size", F.xxhash64("path").alias("hash"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .withColumn("seeded", F.xxhash64("hash", "band"))
        .groupBy("set_id", "size", "band")
        .agg(F.expr(bucket_expr).alias("bucket"))
    )
    signatures = Lookup.build(
        band_buckets.groupBy("set_id").agg(
            F.expr("sort_array(collect_list(struct(band, bucket))).bucket AS signature")
        )
    )
    pairs = _pair_within_buckets(band_buckets)
    for side in ("small", "large"):
        pairs = signatures.renamed(set_id=side, signature=f"of_{side}").attach(
            pairs, [side]
        )
    # Unequal hashes differ in half their bits on average. Allow a margin of five standard errors.
    band_distances = F.expr(
        "zip_with(of_small, of_large, (one, other) -> bit_count(one ^ other))"
    )
    hamming_distance = F.aggregate(band_distances, F.lit(0), lambda acc, x: acc + x)
    estimate = 1 - 2 * hamming_distance / (num_bands * num_hashes * bits)
    return pairs.where(
        estimate >= min_similarity - 5 * 0.6 / math.sqrt(num_bands * num_hashes)
    )


def _choose_lsh_params(min_similarity: float) -> tuple[int, int]:
    """Return the number of bands and the most hashes per band that `MISS_RATE` allows."""
    for num_hashes in range(_MAX_HASHES_PER_BAND, 0, -1):
        if (1 - min_similarity**num_hashes) ** _BANDS <= MISS_RATE:
            return _BANDS, num_hashes
    return math.ceil(math.log(MISS_RATE, 1 - min_similarity)), 1


def _group_sources_by_set(source_paths: DataFrame, min_paths: int) -> Lookup:
    """Map each source to its path set's `set_id` (min source IP), `size` and `sources` count."""
    digests = [
        F.sum(F.xxhash64(F.lit(seed), "path").cast("decimal(38,0)")).alias(
            f"digest_{seed}"
        )
        for seed in (0, 1)
    ]
    fingerprint_cols = ["size", "digest_0", "digest_1"]
    sources = materialize(
        source_paths.groupBy("source_ip")
        .agg(F.count("*").alias("size"), *digests)
        .where(F.col("size") >= min_paths)
    )
    path_sets = sources.groupBy(*fingerprint_cols).agg(
        F.min("source_ip").alias("set_id"), F.count("*").alias("sources")
    )
    members = Lookup.build(path_sets).attach(sources, fingerprint_cols)
    return Lookup.build(members.select("source_ip", "set_id", "size", "sources"))


def _pair_within_buckets(band_buckets: DataFrame) -> DataFrame:
    bucket_keys = ["band", "bucket"]
    collisions = (
        band_buckets.groupBy(*bucket_keys)
        .agg(F.count("*").alias("sets"))
        .where("sets > 1")
    )
    entries = Lookup.build(collisions).attach(band_buckets, bucket_keys)

    def select_join_side(name: str, tile: Column) -> DataFrame:
        return entries.select(
            *bucket_keys, tile.alias("tile"), F.struct("size", "set_id").alias(name)
        )

    return (
        select_join_side("small", _explode_tiles("sets"))
        .join(
            select_join_side("large", _assign_tile("set_id", "sets")),
            [*bucket_keys, "tile"],
        )
        .where("small < large")
        .selectExpr(
            *("small.set_id AS small", "large.set_id AS large"),
            *("small.size AS size", "small.size + large.size AS sizes"),
        )
        .distinct()
    )


def _count_common_paths(candidates: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute each pair's shared path count and Jaccard similarity, tiling large sets."""
    small_paths = paths.select(
        F.col("set_id").alias("small"), "path", _assign_tile("path", "size")
    )
    return (
        candidates.withColumn("tile", _explode_tiles("size"))
        .join(small_paths.toDF("small", "path", "tile"), ["small", "tile"])
        .join(paths.selectExpr("set_id AS large", "path"), ["large", "path"])
        .groupBy("small", "large", "sizes")
        .agg(F.count("*").alias("shared_paths"))
        .withColumn("similarity", F.expr("shared_paths / (sizes - shared_paths)"))
        .drop("sizes")
    )


def _expand_to_source_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of similar sets into source pairs, which need no further verification."""
    left_sources = members.selectExpr("set_id AS small", "source_ip AS one")
    right_sources = members.select(
        F.col("set_id").alias("large"),
        F.col("source_ip").alias("other"),
        _assign_tile("source_ip", "sources").alias("tile"),
    )
    return (
        set_pairs.join(right_sources.select("large", "tile").distinct(), "large")
        .join(left_sources, "small")
        .join(right_sources, ["large", "tile"])
        .where("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS source_a",
            "greatest(one, other) AS source_b",
            "shared_paths",
            "similarity",
        )
    )


def _assign_tile(member_col: str, size_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), F.ceil(F.col(size_col) / _ROWS_PER_TILE))


def _explode_tiles(size_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.ceil(F.col(size_col) / _ROWS_PER_TILE) - 1))

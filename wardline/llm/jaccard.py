"""Exact near-duplicate detection: a Jaccard self-join on sets of word shingles.

Two documents are linked if their similarity meets the threshold.

1. Deduplicate identical shingle sets.
2. Split each set into parts by hash range. Linked sets differ in few shingles, and therefore in
   few parts, so a set with too many unique parts has no links. This prunes most sets without
   shuffling their shingles. Unlike shingles, parts don't recur by chance in a large corpus.
3. Sort each remaining set by ascending shingle frequency and build an inverted index on its
   prefix. Sets of equal size that differ only in unique shingles, such as pages stamped with a
   number, have the same results, so they are grouped into a profile with one representative.
4. Group posting lists with the same leading set into a cell, so a cluster of near-duplicates is
   compared in a few tasks rather than once per shingle. Split oversized cells into tiles.
5. Join each tile with `set_skipping`, which emits a spanning forest and link counts, never pairs.

Because links are counted, the cost is quadratic in the number of mutually similar profiles.
No step loses a link. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardline.llm.corpus import (
    document_key,
    pack_documents,
    get_shuffle_partitions,
    store,
    unpack_documents,
)
from wardline.llm.hashing import combine_hashes, window_hashes, word_hashes
from wardline.llm.set_skipping import ShingleSet, summarize_links, find_similar_pairs
from wardline.llm.tasks import make_arrow_udf, map_partitions, utf8_texts
from wardline.operators.graphs import connected_components
from wardline.operators.skew import Lookup

_TILE_KEY = ("cell", "row_band", "column_band")
_ROWS_PER_BATCH = 10_000
# Below this threshold most parts would be empty and prune nothing, so all sets pass the filter.
_MIN_PERCENT_FOR_PARTITION_FILTER = 70


@dataclass(frozen=True)
class Similarity:
    """Jaccard settings: documents are linked if 100 * |intersection| >= `min_percent` * |union|.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words has one shingle; a text with no words has no shingles and no links.
    `band_sets` and `band_shingles` limit the data held per task and never affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_sets: int = 128
    band_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is 1 to 100 percent"
            )

    def cuts(self, size: int) -> list[tuple[int, int]]:
        """Return the partitioning schemes for a set as (part count, max unmatched parts) pairs.

        Two sets are compared using the smaller set's scheme. Schemes come from a fixed sequence
        of levels, so a set needs only the one or two covering it and its smallest possible match.
        """
        percent = self.min_percent
        if percent < _MIN_PERCENT_FOR_PARTITION_FILTER:
            return [(0, 0)]
        lower, upper = (
            n * (100 - percent) // percent for n in (size * percent // 100, size)
        )
        levels = [0]
        while levels[-1] < upper:
            levels.append(levels[-1] * 3 // 2 + 1)
        return [
            (level + level // 4 + 1, min(level, upper))
            for level in levels
            if level >= lower
        ]

    def is_enough(self, overlap: Column) -> Column:
        """Check whether `overlap` shared shingles can link a set of `size` to any other set."""
        return 100 * overlap.cast("long") >= self.min_percent * F.col("size")

    def is_enough_for_larger(self, overlap: Column) -> Column:
        """Check whether `overlap` shared shingles can link a set to one at least as large."""
        percent = self.min_percent
        return (100 + percent) * overlap.cast("long") >= 2 * percent * F.col("size")


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    `component_id` is the minimum id in the row's connected component, including its own, and
    `n_links` counts the other rows directly linked to it. Only text is compared, so duplicate rows
    are linked but sharing an id creates no link. Rows with null ids are linked as usual, and
    `component_id` is null only if every id in the component is null. Null and empty texts have no
    shingles or links, and long texts are not truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    return _group_near_duplicates(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep each group's first row by `document_key`, unchanged, and all rows with no words."""
    linked = _group_near_duplicates(docs, similarity).where("n_links > 0")
    doc_counts = store(
        linked.groupBy("doc", F.expr("doc = leader").alias("leads")).count()
    )
    deduped = pack_documents(docs).join(
        doc_counts.where("NOT leads OR count > 1"), "doc", "left_anti"
    )
    # Only group leaders with exact duplicate rows need `dropDuplicates`.
    duplicate_leaders = doc_counts.where("leads AND count > 1")
    if not duplicate_leaders.isEmpty():
        deduped = deduped.union(
            pack_documents(docs)
            .join(duplicate_leaders, "doc", "left_semi")
            .dropDuplicates(["doc"])
        )
    return unpack_documents(deduped)


def _group_near_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `doc` key, group results and `leader` (its group's first document key)."""
    signature_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_set_signatures, similarity),
        "digest binary, size bigint, tolerances array<bigint>, parts array<array<bigint>>",
    )
    signatures = store(
        docs.select(
            document_key(), "doc_id", signature_udf("text").alias("set")
        ).select("doc", "doc_id", "set.*")
    )
    sets = store(
        signatures.where("size > 0")
        .groupBy("digest", "size", "tolerances")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(doc) AS doc"),
            F.expr("min(doc_id) AS id"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    ordered_sets = _order_shingles_by_frequency(
        _filter_candidate_sets(sets, signatures, similarity), docs, similarity
    )
    profiles = store(
        ordered_sets.groupBy("shared", "size").agg(
            *map(
                F.expr,
                ("min(set_id) AS set_id", "sum(copies) AS copies", "count(*) AS sets"),
            )
        )
    )
    summaries = map_partitions(
        _partition_into_tiles(profiles.drop("sets"), similarity),
        partial(_join_tiles, similarity.min_percent),
        "set_id bigint, root bigint, links bigint",
    )
    summaries = _propagate_profile_links(
        store(summaries), profiles, ordered_sets, similarity
    )
    return signatures.join(
        _assign_components(sets, summaries), "digest", "left"
    ).selectExpr(
        "doc",
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0L) AS n_links",
        "leader",
    )


def _filter_candidate_sets(
    sets: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune sets that have too many unique parts to match any other set."""
    owner = F.xxhash64("digest", "cut").alias("owner")
    unique_part_counts = (
        signatures.select("digest", F.posexplode("parts").alias("cut", "parts"))
        .select(owner, "parts")
        .select("owner", F.explode("parts").alias("part"))
        .groupBy("part")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .count()
    )
    schemes = sets.select("*", F.posexplode("tolerances").alias("cut", "tolerance"))
    with_counts = schemes.select("*", owner).join(unique_part_counts, "owner", "left")
    candidates = with_counts.where("coalesce(count, 0) <= tolerance")
    return store(candidates.select("doc", "set_id", "size", "copies").distinct())


def _order_shingles_by_frequency(
    candidates: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Collect the shingles each candidate shares with another into `shared`, rarest first."""
    shingle_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_shingle_sets_to_arrow, similarity.shingle_words),
        "array<bigint>",
    )
    texts = (
        docs.select(document_key(), "text")
        .join(candidates, "doc")
        .select("set_id", "text")
    )
    shingle_sets = store(
        texts.distinct().select("set_id", shingle_udf("text").alias("shingles"))
    )
    exploded = shingle_sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = store(exploded.groupBy("shingle").count().where("count > 1"))
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    ordered = (
        exploded.join(counts, "shingle")
        .groupBy("set_id")
        .agg(by_frequency.alias("shared"))
    )
    with_sizes = ordered.join(candidates.drop("doc"), "set_id")
    return store(with_sizes.where(similarity.is_enough(F.size("shared"))))


def _partition_into_tiles(ordered_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign sets to tiles, repartition by tile and sort each tile by ascending set size."""
    remaining = F.col("length") - F.col("probe")
    prefix_entries = (
        ordered_sets.withColumn("length", F.size("shared"))
        .select(
            "set_id", "size", "length", F.posexplode("shared").alias("probe", "shingle")
        )
        .where(similarity.is_enough(remaining))
    )
    postings = prefix_entries.groupBy("shingle").agg(
        F.min(
            F.when(similarity.is_enough_for_larger(remaining), F.col("set_id"))
        ).alias("cell"),
        *map(
            F.expr, ("count(*) AS sets", "min(size) AS smallest", "max(size) AS size")
        ),
    )
    is_compatible_pair = (F.col("sets") == 2) & similarity.is_enough(F.col("smallest"))
    postings = postings.where(
        F.col("cell").isNotNull() & ((F.col("sets") > 2) | is_compatible_pair)
    )
    cell_members = store(
        prefix_entries.join(store(postings.select("shingle", "cell")), "shingle")
        .groupBy("cell", "set_id", "length")
        .agg(F.collect_list("probe").alias("probes"))
    )
    load = F.greatest(
        F.count("*") / similarity.band_sets, F.sum("length") / similarity.band_shingles
    )
    skewed_cells = (
        cell_members.groupBy("cell").agg(F.ceil(load).alias("bands")).where("bands > 1")
    )
    return (
        Lookup.build(skewed_cells, as_table=True)
        .attach(cell_members, ["cell"], "left")
        .fillna({"bands": 1})
        .join(ordered_sets, "set_id")
        .selectExpr("*", "pmod(xxhash64(set_id), bands) AS band")
        .selectExpr("*", "explode(sequence(0, bands - 1)) AS other_band")
        .selectExpr(
            "cell",
            "least(band, other_band) AS row_band",
            "greatest(band, other_band) AS column_band",
            *(
                "set_id",
                "size",
                "copies",
                "int(band > other_band) AS side",
                "shared",
                "probes",
            ),
        )
        .repartition(get_shuffle_partitions(ordered_sets.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "size", "set_id")
    )


def _propagate_profile_links(
    summaries: DataFrame,
    profiles: DataFrame,
    ordered_sets: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Propagate each profile's links to its member sets and add the links between members."""
    profile_key = F.expr(
        "struct(size, xxhash64(shared) AS one, hash(shared) AS other) AS profile"
    )
    external_links = summaries.groupBy("set_id").agg(F.sum("links").alias("outward"))
    linked_profiles = (
        profiles.where("sets > 1")
        .withColumn("inward", similarity.is_enough_for_larger(F.size("shared")))
        .select(profile_key, "set_id", "inward", F.col("copies").alias("all_copies"))
        .join(external_links, "set_id", "left")
        .where("inward OR outward > 0")
        .withColumnRenamed("set_id", "root")
    )
    members = Lookup.build(linked_profiles, as_table=True).attach(
        ordered_sets.select(profile_key, "set_id", "copies"), ["profile"]
    )
    links_sql = "IF(inward, all_copies - copies, 0) + IF(set_id = root, 0, coalesce(outward, 0))"
    return store(summaries.union(members.selectExpr("set_id", "root", links_sql)))


def _assign_components(sets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return `component_id`, `leader` and `n_links` by `digest` for linked or duplicated sets."""
    edges = summaries.where("set_id != root").selectExpr(
        "set_id AS high", "root AS low"
    )
    linked_sets = (
        connected_components(edges)
        .toDF("set_id", "component")
        .unionByName(summaries.select("set_id", "links"), allowMissingColumns=True)
        .groupBy("set_id")
        .agg(F.min("component").alias("component"), F.sum("links").alias("links"))
    )
    members = store(
        sets.join(linked_sets, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumn("n_links", F.expr("copies - 1 + coalesce(links, 0)"))
        .where("n_links > 0")
    )
    leaders = members.groupBy("component").agg(
        F.min("id").alias("component_id"), F.min("doc").alias("leader")
    )
    labeled = Lookup.build(leaders, as_table=True).attach(members, ["component"])
    return store(labeled.select("digest", "component_id", "leader", "n_links"))


def _compute_shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words, offsets = word_hashes([text.lower() for text in utf8_texts(texts)])
    shingles = window_hashes(words, shingle_words)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= shingle_words:
            hashes = np.sort(shingles[start : stop - shingle_words + 1].view(np.int64))
            sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        else:
            text_hash = window_hashes(words[start:stop], max(stop - start, 1))
            sets.append(
                combine_hashes(text_hash, np.uint64(stop - start)).view(np.int64)
            )
    return sets


def _shingle_sets_to_arrow(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(_compute_shingle_sets(shingle_words, texts), pa.list_(pa.int64()))


def _compute_set_signatures(similarity: Similarity, texts: pa.Array) -> pa.Array:
    """Compute each set's digest and size, plus the tolerance and part hashes for each scheme."""
    signatures = []
    for shingles in _compute_shingle_sets(similarity.shingle_words, texts):
        part_counts, tolerances = zip(*similarity.cuts(len(shingles)))
        parts = [
            _hash_shingle_ranges(shingles.view(np.uint64), count)
            for count in part_counts
        ]
        signatures.append(
            (xxh3_128_digest(shingles.tobytes()), len(shingles), tolerances, parts)
        )
    int_list_type = pa.list_(pa.int64())
    fields = {"tolerances": int_list_type, "parts": pa.list_(int_list_type)}
    return pa.array(
        signatures, pa.struct({"digest": pa.binary(), "size": pa.int64(), **fields})
    )


def _hash_shingle_ranges(shingles: np.ndarray, count: int) -> np.ndarray:
    """Bucket shingles into `count` equal hash ranges and hash each bucket with its range id."""
    sums = np.zeros(count, np.uint64)
    if count:
        np.add.at(sums, (((shingles >> 32) * count) >> 32).view(np.int64), shingles)
    return combine_hashes(sums, np.arange(count, dtype=np.uint64) + (count << 32)).view(
        np.int64
    )


def _join_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(*map(_to_python_list, batch.columns))
    )
    summaries = (
        summary
        for (_, row_band, column_band), tile in groupby(rows, itemgetter(0, 1, 2))
        for summary in summarize_links(
            find_similar_pairs(
                (ShingleSet(*row[3:]) for row in tile), percent, row_band != column_band
            )
        )
    )
    summary_type = pa.struct(dict.fromkeys(("set_id", "root", "links"), pa.int64()))
    while chunk := list(islice(summaries, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, summary_type))


def _to_python_list(column: pa.Array) -> list:
    """Convert like `to_pylist`, but without creating an Arrow scalar for every list element."""
    return [value.tolist() for value in column.to_numpy(zero_copy_only=False)]

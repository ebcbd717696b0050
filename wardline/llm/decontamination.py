"""Benchmark decontamination: detect benchmark text in training documents, allowing substitutions.

A spaced seed hashes only the words at the 1s of a fixed mask (Ma, Tromp and Li, 2002), so it still
matches when the words at its 0s differ. Seeds from every position of every document are joined to
the benchmark seeds. Each hit defines an alignment between a document and an item, which is then
verified word by word.

Only built-in functions are used. Words are lowercased sequences of letters and digits, compared by
their 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import document_key, pack_documents, store, unpack_documents
from wardline.llm.words import extract_words
from wardline.operators.skew import Lookup


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and seed masks for contamination detection.

    A document is contaminated if `min_words` consecutive words match a benchmark item with at most
    `max_changed` substitutions. Shorter items must match exactly and in full. Items with fewer than
    `min_item_words` words are ignored, since they could appear in any text by chance.

    The masks must be lossless: for any placement of substitutions, at least one mask must avoid
    them all. This is validated on construction, so the choice of masks never affects the result.
    """

    min_words: int = 13
    max_changed: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        changes = combinations(range(self.min_words), self.max_changed)
        cases = [
            (self.min_item_words, ()),
            *((self.min_words, changed) for changed in changes),
        ]
        for length, changed in cases:
            if not any(
                all(start + offset not in changed for offset in _mask_offsets(mask))
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            ):
                raise ValueError(
                    f"no mask fits into {length} words with changes at {changed}"
                )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items` and `overlap_words` columns to `docs`.

    `benchmark` must have `item_id` and `text` columns. `n_items` is the number of items found in
    the document, counting items with identical words once. `overlap_words` is the length of the
    longest overlap, or 0 if there is none.

    Each row is evaluated on its own full text, regardless of its id, and duplicate rows get the
    same result. Null and empty texts are never contaminated. Null or empty items match nothing, as
    does an empty benchmark. Other columns pass through unless they share a name with an output
    column. Empty input returns no rows.
    """
    overlaps = _find_overlaps(docs, benchmark, config).groupBy("doc")
    overlaps = overlaps.agg(
        F.count("*").alias("items"), F.max("overlap_words").alias("longest")
    )
    return unpack_documents(
        Lookup.build(overlaps, as_table=True).attach(
            pack_documents(docs), ["doc"], "left"
        ),
        contaminated=F.col("items").isNotNull(),
        n_items=F.coalesce("items", F.lit(0)),
        overlap_words=F.coalesce("longest", F.lit(0)).cast("long"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, unchanged."""
    counts = _find_overlaps(docs, benchmark, config).groupBy("doc").count()
    marked = Lookup.build(counts, as_table=True).attach(
        pack_documents(docs), ["doc"], "left"
    )
    return unpack_documents(marked.where("count IS NULL"))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return document-item matches as `doc_id`, `item_id`, `first_word` and `overlap_words`.

    Each pair appears once with its longest overlap, with ties broken by earliest position. Items
    with identical words are reported under their smallest id.
    """
    return _find_overlaps(docs, benchmark, config).drop("doc", "item")


def _hash_words() -> Column:
    return F.transform(extract_words("text"), lambda word: F.xxhash64(word)).alias(
        "words"
    )


def _generate_seeds(df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one `seed` row per mask and per position (`place`) in `words` where the mask fits."""
    seed_exprs = [
        f"IF(place + {len(mask)} <= size(words), xxhash64({mask_index}, "
        + ", ".join(f"words[place + {offset}]" for offset in _mask_offsets(mask))
        + "), NULL)"
        for mask_index, mask in enumerate(config.masks)
    ]
    # An inner explode would make the optimizer tokenize every text again to check for empty arrays.
    positions = df.select("*", F.posexplode_outer("words").alias("place", "word"))
    seeds = positions.selectExpr(
        "*", f"explode(array({', '.join(seed_exprs)})) AS seed"
    )
    return seeds.where("seed IS NOT NULL").drop("words", "word")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    items = store(
        benchmark.groupBy(_hash_words())
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr(
            "*", "monotonically_increasing_id() AS item", "size(words) AS item_size"
        )
        .where(F.col("item_size") >= config.min_item_words)
    )
    item_seeds = _generate_seeds(items.drop("item_id"), config).withColumnRenamed(
        "place", "item_place"
    )
    hits = Lookup.build(item_seeds, as_table=True).attach(
        _generate_seeds(docs.select(document_key(), _hash_words()), config), ["seed"]
    )
    alignment = F.expr("struct(item, item_size, place - item_place AS shift)")
    alignments = hits.groupBy("doc").agg(F.collect_set(alignment).alias("alignments"))

    # For each document with a seed hit, keep only the words aligned with the item.
    aligned = (
        Lookup.build(alignments, as_table=True)
        .attach(docs.select(document_key(), "doc_id", "text"), ["doc"])
        .select("doc", "doc_id", _hash_words(), "alignments")
        .select("doc", "doc_id", "words", F.inline("alignments"))
        .selectExpr("*", "greatest(shift, 0) AS start")
        .withColumn(
            "words", F.expr("slice(words, start + 1, item_size + shift - start)")
        )
    )
    item_words = Lookup.measure(
        items.selectExpr("item", "item_id", "words AS item_words")
    )
    overlaps = _with_longest_overlap(
        item_words.attach(aligned, ["item"]), config.max_changed
    )
    is_exact_match = F.expr("words = item_words")
    return (
        overlaps.groupBy("doc", "doc_id", "item", "item_id")
        .agg(
            F.max("longest").alias("longest"), F.bool_or(is_exact_match).alias("whole")
        )
        .where((F.col("longest.length") >= config.min_words) | F.col("whole"))
        .selectExpr(
            "*", "-longest.before AS first_word", "longest.length AS overlap_words"
        )
        .drop("longest", "whole")
    )


def _with_longest_overlap(aligned: DataFrame, max_changed: int) -> DataFrame:
    """Add a `longest` struct for the longest span with at most `max_changed` mismatches.

    The struct holds the span's `length` and its negated start position (`before`). Each candidate
    span lies between mismatch `i` and mismatch `i + max_changed + 1`, treating both boundaries of
    the aligned words as mismatches.
    """
    mismatches = "transform(words, (word, at) -> IF(word != item_words[at + start - shift], at, NULL))"
    spans = f"""transform(stops, (stop, at) -> struct(
        stops[least(at + {max_changed + 1}, size(stops) - 1)] - stop - 1 AS length,
        -(start + stop + 1) AS before))"""
    boundaries = (
        f"concat(array(-1), array_compact({mismatches}), array(size(words))) AS stops"
    )
    return aligned.selectExpr("*", boundaries).selectExpr(
        "*", f"array_max({spans}) AS longest"
    )

"""License detection using n-gram matching and diagonal voting.

Each document's word trigrams are hashed and joined to their positions in the templates. Each hit
votes for its diagonal: the document position minus the template position. An exact copy of a
template falls on one diagonal, and each inserted or deleted word shifts it by one, so neighboring
diagonals are merged into bands. A band with enough votes is extended to both ends of its template,
and the resulting span is verified by word-level edit distance.

The scan outputs only hit positions. Documents with a candidate band are tokenized again, and all
other texts are filtered out before any shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.corpus import document_key, prefilter_by_keys, store
from wardline.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from wardline.llm.words import word_string

GRAM_WORDS = 3
# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

# A larger gap between diagonals starts a new band, regardless of template length.
_MAX_SHIFT = 12


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each row's full text and return its `doc_id`, `n_words` and template match summary.

    `n_base` counts base template matches, `first_word` and `last_word` are their minimum and
    maximum start positions (null if there are none), and `base_labels` lists their labels. `labels`
    covers all matched templates; both lists are sorted and comma-separated. `score` is the highest
    similarity, or 0. Null and empty texts have no words or labels. Rows are evaluated
    independently, regardless of ids or duplicates. Other columns are ignored, and empty input
    returns no rows.
    """
    template_df = _build_template_table(docs.sparkSession, templates)
    hits = _find_ngram_hits(docs, templates, template_df)
    base_start = F.when(F.col("base"), F.col("first_word").cast("long"))
    match_stats = (
        _find_verified_spans(docs, hits, template_df)
        .groupBy("doc")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct_labels(F.when(F.col("base"), F.col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    all_docs = hits.where("template IS NULL").select("doc", "doc_id", "n_words")
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return all_docs.join(store(match_stats), "doc", "left").fillna(defaults).drop("doc")


def license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return matches per distinct row: `doc_id`, `label`, `first_word`, `span_words`, `score`."""
    template_df = _build_template_table(docs.sparkSession, templates)
    spans = _find_verified_spans(
        docs, _find_ngram_hits(docs, templates, template_df), template_df
    )
    return spans.select("doc_id", "label", "first_word", "span_words", "score")


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(labels)), ",")


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for index, template in enumerate(templates):
        words = template.words()
        ngram_size = min(GRAM_WORDS, len(words))
        max_edits = len(words) * (100 - template.min_percent) // 100
        # Each edit invalidates at most `ngram_size` n-grams.
        min_votes = max(1, len(words) - ngram_size + 1 - ngram_size * max_edits)
        row = {
            "template": index,
            "label": template.label,
            "base": template.base,
            "words": words,
        }
        rows.append(
            row | {"gram": ngram_size, "edits": max_edits, "min_votes": min_votes}
        )
    word_counts = [len(entry["words"]) for entry in rows]
    if not min(word_counts, default=0) or sum(word_counts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates with words, {MAX_TEMPLATE_WORDS} at most in all"
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _extract_words() -> Column:
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _ngram_hash_sql(length: int) -> str:
    """Build SQL to hash `length` words from `place`. Out-of-bounds n-grams match no template."""
    return f"xxhash64({length}, {', '.join(f'get(words, place + {n})' for n in range(length))})"


def _find_ngram_hits(
    docs: DataFrame, templates: Sequence[Template], template_df: DataFrame
) -> DataFrame:
    """Return one row per n-gram hit, plus a sentinel with a null `template` per input row."""
    lengths = sorted({min(GRAM_WORDS, len(template.words())) for template in templates})
    hash_cases = " ".join(
        f"WHEN {length} THEN {_ngram_hash_sql(length)}" for length in lengths
    )
    ngrams = template_df.selectExpr(
        "*", "explode(sequence(0, int(size(words) - gram))) AS place"
    )
    ngrams = ngrams.selectExpr(
        f"CASE gram {hash_cases} END AS run", "template", "place AS offset"
    )

    return store(
        docs.select(document_key(), "doc_id", _extract_words().alias("words"))
        .selectExpr("*", "explode(sequence(-1, size(words) - 1)) AS place")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(_ngram_hash_sql, lengths))})) AS (kind, run)",
        )
        .join(F.broadcast(ngrams), "run", "left")
        .where("template IS NOT NULL OR (place = -1 AND kind = 0)")
        .selectExpr(
            *("doc", "doc_id", "bigint(size(words)) AS n_words", "template", "place"),
            "place - offset AS diagonal",
        )
    )


def _find_candidate_bands(hits: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return each document's `bands` with enough votes, as first/last hits and diagonal ranges."""
    diagonals = (
        hits.join(F.broadcast(template_df.select("template", "edits")), "template")
        .groupBy("doc", "doc_id", "template", "edits", "diagonal")
        .agg(F.collect_set(F.struct("place", "diagonal")).alias("votes"))
    )
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    bands = (
        diagonals.withColumn("apart", gap > F.least("edits", F.lit(_MAX_SHIFT)))
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy("doc", "doc_id", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
        .join(F.broadcast(template_df), "template")
        .where("size(votes) >= min_votes")
    )
    band_sql = """struct(template, votes[0] AS head, element_at(votes, -1) AS tail,
        array_min(votes.diagonal) AS low, array_max(votes.diagonal) AS high)"""
    return store(
        bands.groupBy("doc").agg(F.collect_set(F.expr(band_sql)).alias("bands"))
    )


def _add_context_words(
    docs: DataFrame, bands: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Add the words each band's match could cover (`around`) and their start offset (`origin`)."""
    context_length = "int(high + size(words) + edits - origin)"
    return store(
        prefilter_by_keys(docs.select(document_key(), "doc_id", "text"), bands, "doc")
        .join(bands, "doc")
        .select("doc", "doc_id", _extract_words().alias("all_words"), "bands")
        .select("doc", "doc_id", "all_words", F.inline("bands"))
        .join(F.broadcast(template_df), "template")
        .withColumn("origin", F.expr("int(greatest(0, low - edits))"))
        .withColumn("around", F.expr(f"slice(all_words, origin + 1, {context_length})"))
        .select(
            "doc",
            "doc_id",
            "template",
            "head",
            "tail",
            "low",
            "high",
            "origin",
            "around",
        )
        .distinct()
    )


def _edit_distance_sql(start: str, stop: str) -> str:
    """Build SQL for the edit distance between the template and the words in [`start`, `stop`)."""
    return (
        f"levenshtein(substr(spelling, {start} - origin + 1, {stop} - {start}), wanted)"
    )


def _find_verified_spans(
    docs: DataFrame, hits: DataFrame, template_df: DataFrame
) -> DataFrame:
    # The diagonals of the first and last hits give the span boundaries, unless words were inserted
    # or deleted outside those hits. Search nearby positions too, breaking ties by shortest span.
    starts = """sequence(
        int(greatest(0, head.diagonal - least(edits, head.place - head.diagonal))),
        int(greatest(head.place, high)))"""
    remaining = "tail.diagonal + size(words) - tail.place - gram"
    stops = f"""sequence(
        int(least(tail.place + gram, low + size(words))),
        int(least(origin + size(around), tail.diagonal + size(words) + least(edits, {remaining}))))"""
    start_costs = f"transform({starts}, at -> array({_edit_distance_sql('at', 'int(tail.place + gram)')}, -at))"
    stop_costs = (
        f"transform({stops}, at -> array({_edit_distance_sql('first_word', 'at')}, at))"
    )
    span_sql = (
        "slice(around, first_word - origin + 1, greatest(0, best[1] - first_word))"
    )
    return (
        _add_context_words(docs, _find_candidate_bands(hits, template_df), template_df)
        .join(
            F.broadcast(template_df.withColumn("wanted", word_string("words"))),
            "template",
        )
        .withColumn("spelling", word_string("around"))
        .withColumn("first_word", F.expr(f"-array_min({start_costs})[1]"))
        # `explode` prevents the optimizer from inlining the search expression into the filter.
        .withColumn("best", F.explode(F.expr(f"array(array_min({stop_costs}))")))
        .withColumn("span", F.expr(span_sql))
        .withColumn("distance", F.expr("IF(span = words, 0, greatest(best[0], 1))"))
        .where("distance <= edits")
        .selectExpr(
            *("doc", "doc_id", "label", "base", "first_word"),
            "size(span) AS span_words",
            "1 - distance / size(words) AS score",
        )
    )

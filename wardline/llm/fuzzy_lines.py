"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised by lowercasing, replacing digits with 0 and stripping punctuation. Distinct
lines match if their word-level edit similarity meets a threshold, and only the first occurrence in
each connected component is kept.

Candidate generation has no false negatives. An edit affects only the few word n-grams that cover
it, so under a global n-gram ordering, similar lines share one of their first n-grams (the prefix
filter of Chaudhuri, Ganti and Kaushik, 2006). N-grams are ordered rarest first, so a line whose
prefix n-grams are unique is pruned immediately, and a boilerplate phrase only buckets together
lines that contain little else. Lines in the same bucket are compared unless the length, position
or word bitmap filters rule the pair out. Only built-in functions are used.

Lines that share a long passage but remain in different groups require an all-pairs comparison.
This takes quadratic time, but it is distributed across tasks and rejected pairs are never written.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.corpus import (
    document_key,
    pack_documents,
    prefilter_by_keys,
    get_shuffle_partitions,
    store,
    store_and_count,
    stored_briefly,
    unpack_documents,
)
from wardline.llm.words import WORD_CHARACTER, code_string, extract_words, word_codes
from wardline.operators.graphs import connected_components
from wardline.operators.skew import Lookup
from wardline.session import session_settings

# Longer n-grams produce fewer chance matches, but fewer of them survive edits.
_NGRAM_SIZE = 4
# Padding code for positions beyond either end of a line.
_NO_WORD_SENTINEL = 2**20
# N-grams are counted in multiple passes so that only a fraction of them is on disk at a time.
_PASSES = 2
_NGRAMS_PER_TASK = 1_500_000
# N-grams are shuffled and sorted as integer arrays, which is far cheaper than one row per n-gram.
_NGRAMS_PER_ARRAY = 2**17
# Tasks hold their arrays in memory, so cap the input or shuffle data that each one reads.
_TASK_BYTES = 8 * 1024 * 1024
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_ARRAY_SETTINGS = {
    # Above this many arrays per task, Spark falls back to sorting individual n-gram rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**18),
    # Without whole-stage codegen, an exploded array is copied into every output row.
    "spark.sql.codegen.wholeStage": "true",
}
# Intermediate tables hold mostly hashes, which don't benefit from dictionary encoding.
_HASH_TABLE_SETTINGS = {"parquet.enable.dictionary": "false"}
# Bit width of an n-gram's position in its line. Larger positions are treated as unknown.
_POSITION_BITS = 10
_MAX_POSITION = 2**_POSITION_BITS - 1
_OCCURRENCE_EXPR = f"shiftleft(line, {_POSITION_BITS}) | least(at, {_MAX_POSITION})"
# Inclusive upper count for each n-gram frequency tier. The tier is stored from `_TIER_BIT` upward.
_TIER_COUNTS = tuple(2 * 4**tier for tier in range(9))
_TIER_BIT = 57
# An offset between two positions needs one more bit than a position; 0 means unknown.
_OFFSET_BITS = _POSITION_BITS + 1
# An n-gram is frequent if it occurs at least `_FREQUENT_NGRAMS` times in a sample. These hot keys
# are not shuffled to a single task for counting. This only affects the n-gram ordering, and every
# ordering yields the same matches.
_SAMPLE_WORDS = 1_000_000
_FREQUENT_NGRAMS = 20
_BITMAP_COLUMNS = tuple(f"bits_{i}" for i in range(8))
# A heavy hitter (a word making up more than 1 / `_HEAVY_ONE_IN` of its line) also sets its bit in a
# second bitmap, which is folded to half the width.
_HEAVY_ONE_IN = 16
_HEAVY_BITMAP_COLUMNS = tuple(f"heavy_{name}" for name in _BITMAP_COLUMNS[:4])
# A third bitmap sets one bit per repeat of a word, up to this limit.
_REPEATS = 6
_REPEAT_BITMAP_COLUMNS = tuple(f"repeat_{name}" for name in _BITMAP_COLUMNS[:4])
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_CHUNK_WORDS = 256
# Longer lines are not replicated to every bucket; they are joined only to pairs that need them.
_LONG_WORDS = 8 * _CHUNK_WORDS
# A group with at least this many lines in a bucket is a large cluster (`crowd_lines`) there.
# The bucket's remaining lines are called loose (`loose_lines`).
_CROWD_LINES = 128
# A cluster yields an edge from each probe to each of its lines, so round one uses very few probes.
_FIRST_STARTS = 4
# The next round probes with about this many lines of the largest bucket, and each later round grows
# by this factor. A round that would sample over a quarter of the lines uses all of them.
_SWEEP_GROWTH = 32
_SPARSE_ONE_IN = 4
_ENDPOINT_COLUMNS = ("group", "other_group")


@dataclass(frozen=True)
class LineMatchConfig:
    """Two lines match if 1 - (word edits / words in the longer line) is at least `min_percent`."""

    min_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def runs(self, lines: DataFrame, pass_index: int | None = None) -> DataFrame:
        """Return one row per n-gram of `codes`, with its `line`, hash `key` and position `at`.

        N-grams may extend past the ends of a line, and are short enough that at least one survives
        the allowed edits. `pass_index` selects a single pass; equal n-grams are in the same pass.
        """
        length, padding = self._run_shape()
        starts = f"sequence({-padding}, n_words - {length - padding})"
        words = [
            f"coalesce(get(codes, at + {step}), {_NO_WORD_SENTINEL})"
            for step in range(length)
        ]
        positions = lines.selectExpr("line", "codes", f"explode({starts}) AS at")
        if pass_index is not None:
            pass_key = f"{words[0]} ^ shiftright({words[-1]}, 1)"
            positions = positions.where(f"({pass_key}) % {_PASSES} = {pass_index}")
        # Pack three word codes into one bigint so they are hashed in a single step.
        shifted = (
            f"shiftleft(bigint({word}), {21 * i})" for i, word in enumerate(words[:3])
        )
        ngram = ", ".join([" | ".join(shifted), *words[3:]])
        return positions.selectExpr(
            "line", f"xxhash64({ngram}) AS key", f"at + {padding} AS at"
        )

    def common_runs(self) -> Column:
        """Return the minimum number of n-grams a line of `n_words` shares with any similar line."""
        length, padding = self._run_shape()
        max_affected = f"bigint(n_words) * {length * (100 - self.min_percent)} DIV 100"
        return F.expr(f"n_words + {2 * padding - length + 1} - {max_affected}")

    def places_fit(self, shift: Column) -> Column:
        """Check the length and position filter against the line in the `other_` columns.

        `shift` is the shared n-gram's position in this line minus its position in the other line.
        Null allows any shift.
        """
        return F.least("n_words", "other_n_words") >= self._matches_needed(shift)

    def are_candidates(self, shift: Column) -> Column:
        """Check whether a pair passes both `places_fit` and the bitmap filter.

        A bit set in only one line implies an unmatched word, or many if the word is a heavy hitter.
        Each bit count appears only once in the expression, because the JVM won't compile the
        generated code for a much longer predicate.
        """

        def count_common_bits(columns: tuple[str, ...]) -> str:
            return " + ".join(f"bit_count({name} & other_{name})" for name in columns)

        def subtract_unmatched_heavy(left: str, right: str) -> str:
            unmatched = " + ".join(
                f"bit_count({left}{heavy} & ~({right}{low} | {right}{high}))"
                for heavy, low, high in zip(
                    _HEAVY_BITMAP_COLUMNS,
                    _BITMAP_COLUMNS,
                    _BITMAP_COLUMNS[len(_HEAVY_BITMAP_COLUMNS) :],
                )
            )
            return f"{left}beyond_words - ({unmatched}) * ({left}n_words DIV {_HEAVY_ONE_IN})"

        extra_bounds = (
            f"{count_common_bits(_REPEAT_BITMAP_COLUMNS)} + least(beyond_repeats, other_beyond_repeats)",
            subtract_unmatched_heavy("", "other_"),
            subtract_unmatched_heavy("other_", ""),
        )
        max_matches = F.expr(
            f"{count_common_bits(_BITMAP_COLUMNS)} + least({', '.join(extra_bounds)})"
        )
        return self.places_fit(shift) & (max_matches >= self._matches_needed(shift))

    def within_edits(self) -> Column:
        """Check whether `spelling` is within the allowed edit distance of `other_spelling`.

        The result is null if either is null.
        """
        return (
            F.call_function("levenshtein", "spelling", "other_spelling", self._edits())
            >= 0
        )

    def are_similar(self) -> Column:
        """Check the same condition as `within_edits`, with fast paths for long lines.

        Exact edit distance takes quadratic time. Two much cheaper upper bounds resolve most pairs:
        the Hamming distance and, for very long lines, the sum of per-chunk edit distances.
        """

        def add_chunk_distance(acc: Column, start: Column) -> Column:
            return acc + F.levenshtein(
                *(F.substring(name, start, _CHUNK_WORDS) for name in columns)
            )

        columns = ("spelling", "other_spelling")
        max_len = F.greatest("n_words", "other_n_words")
        matches = F.zip_with(
            *(F.split(name, "") for name in columns), lambda a, b: a.eqNullSafe(b)
        )
        bound = F.aggregate(
            F.sequence(F.lit(1), max_len, F.lit(_CHUNK_WORDS)),
            F.lit(0),
            add_chunk_distance,
        )
        return (
            (
                (max_len > _CHUNK_WORDS // 4)
                & (F.size(F.array_remove(matches, True)) <= self._edits())
            )
            | ((max_len > _LONG_WORDS) & (bound <= self._edits()))
            | self.within_edits()
        )

    def may_have_links(self) -> Column:
        """Check whether a line is long enough to allow at least one edit."""
        return (F.col("n_words") + 1).cast("long") * (100 - self.min_percent) >= 100

    def _run_shape(self) -> tuple[int, int]:
        """Return the n-gram length and the padding at each end of a line, both in words."""
        length = min(_NGRAM_SIZE, 100 // max(100 - self.min_percent, 1))
        # Many lines share a first or last word, so boundary n-grams with a single real word are
        # generated only for short n-gram lengths, which require them.
        return length, length - (2 if length > 2 else 1)

    def _matches_needed(self, shift: Column) -> Column:
        """Return the word matches required at `shift`; each unmatched position costs one edit."""
        shift = F.coalesce(shift, F.lit(0))
        span = F.greatest("n_words", F.col("other_n_words") + shift) - F.least(
            shift, F.lit(0)
        )
        return span - self._edits()

    def _edits(self) -> Column:
        max_len = "bigint(greatest(n_words, other_n_words))"
        return F.expr(f"int({max_len} * {100 - self.min_percent} DIV 100)")


def drop_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first occurrence by `doc_id`, then position.

    `text` is rebuilt from the retained lines, unchanged and in order. `n_lines` counts the lines
    containing a word and `n_removed` counts those dropped, including duplicates within a document.
    Lines without words are always kept, so null and empty texts are unchanged. Lines are compared
    in full regardless of length.

    Duplicate rows are treated as one document and get the same result; see `document_key` for null
    and duplicate ids. Other columns pass through unless they share a name with an output column.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    with (
        session_settings(spark, _HASH_TABLE_SETTINGS),
        stored_briefly(_get_distinct_lines(docs)) as distinct_lines,
    ):
        lines, n_words, line_bits = _assign_compact_ids(distinct_lines)
        with session_settings(spark, _get_ngram_shuffle_settings(spark, n_words)):
            eligible_lines = lines.where(matching.may_have_links())
            shared_ngrams = _find_shared_ngrams(
                eligible_lines, n_words, line_bits, matching
            )
            members = _assign_buckets(eligible_lines, shared_ngrams, matching)
        non_pivots = _pair_with_pivots(members)
        pairs = non_pivots.where(matching.places_fit(_position_offset())).select(
            "line", "other_line"
        )
        pairs = store(pairs.distinct())
        non_pivots = non_pivots.where("n_members > 2")
        candidates = _filter_candidate_lines(lines, pairs, non_pivots)
        positions = _get_retained_positions(
            lines, _cluster_similar_lines(candidates, pairs, non_pivots, matching)
        )
    return _rebuild_texts(docs, positions)


def line_fingerprints(docs: DataFrame) -> DataFrame:
    """Return a fingerprint row for each line that contains a word.

    The columns are `doc`, `line_no`, `n_words`, `plain` (the normalised text), `line_hash` and
    `codes` (a short hash of each word).
    """
    texts = docs.select(document_key(), "text")
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return (
        lines.where(F.col("line").rlike(WORD_CHARACTER))
        .select("doc", "line_no", _normalise_line(F.col("line")).alias("plain"))
        .withColumns(
            {
                "line_hash": F.xxhash64("plain"),
                "codes": word_codes(F.split("plain", " ")),
            }
        )
        .withColumn("n_words", F.size("codes"))
    )


def _normalise_line(line: Column) -> Column:
    # Most lines contain only Latin words, spaces, commas and periods, and can skip word extraction.
    fast_path = F.lower(line)
    for punctuation in ",.":
        fast_path = F.replace(fast_path, F.lit(punctuation))
    word = f"[{_LATIN_LETTERS}]++[,.]*+"
    fallback = F.concat_ws(" ", extract_words(F.regexp_replace(line, "[1-9]", "0")))
    return F.when(line.rlike(rf"^{word}(?: {word})*+\z"), fast_path).otherwise(fallback)


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the distinct normalised lines, each with a `line` id and its `first` occurrence."""
    return (
        line_fingerprints(docs)
        .groupBy("line_hash", "n_words", "codes")
        .agg(F.min(F.struct("doc", "line_no")).alias("first"))
        .select(
            F.monotonically_increasing_id().alias("line"), "n_words", "codes", "first"
        )
    )


def _assign_compact_ids(lines: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the lines with compact ids, their total word count and the bit width of the ids."""
    partition_id = "shiftright(line, 33)"
    row_index = f"(line & {2**33 - 1})"
    stats = lines.selectExpr(
        "sum(n_words)", f"max({partition_id}) + 1", f"max({row_index}) + 1"
    ).first()
    n_words, n_partitions, n_rows = (value or 0 for value in stats)
    renumbered = lines.withColumn(
        "line", F.expr(f"{partition_id} * {n_rows} + {row_index}")
    )
    return renumbered, n_words, (n_partitions * n_rows).bit_length()


def _rank_frequent_ngrams(
    lines: DataFrame, n_words: int, matching: LineMatchConfig
) -> Lookup:
    """Map each frequent n-gram's `key` to a `rank` packing its tier and first sampled occurrence.

    These tiers rank above those of fully counted n-grams. The sampling rate is high enough to
    detect an n-gram that would fill an array. Very long lines are oversampled, since a few of them
    could fill one on their own.
    """
    interval = min(n_words // _SAMPLE_WORDS + 1, _NGRAMS_PER_ARRAY // _FREQUENT_NGRAMS)
    sample = lines.where(
        f"pmod(xxhash64(line), {interval}) / {interval} < n_words / {_NGRAMS_PER_ARRAY}"
    )
    counts = matching.runs(sample).groupBy("key")
    counts = counts.agg(
        F.count("*").alias("n"), F.min(F.expr(_OCCURRENCE_EXPR)).alias("first")
    )
    tier = f"{len(_TIER_COUNTS)} + bigint(log(4, n))"
    # Any number of unrelated n-grams could first occur in one very long line; separate them by key.
    key_based_id = f"shiftrightunsigned(key, {64 - _TIER_BIT}) | {_MAX_POSITION}"
    first = f"IF({_place('first')} = {_MAX_POSITION}, {key_based_id}, first)"
    rank = f"shiftleft({tier}, {_TIER_BIT}) | {first} AS rank"
    frequent = counts.where(F.col("n") >= _FREQUENT_NGRAMS).selectExpr("key", rank)
    return Lookup.build(frequent, as_table=True)


def _place(occurrence: str) -> str:
    return f"({occurrence} & {_MAX_POSITION})"


def _find_shared_ngrams(
    lines: DataFrame, n_words: int, line_bits: int, matching: LineMatchConfig
) -> DataFrame:
    """Return the `line` and `mark` (packed bucket key and offset) of each repeated n-gram.

    N-grams in the same tier that first occur in the same line share a key, so a passage produces
    few buckets even if its copies are edited. Keys increase with the tier. Offsets are relative to
    the n-gram's first occurrence, which preserves the shift between any two lines.
    """
    frequent = _rank_frequent_ngrams(lines, n_words, matching)
    line, first_line, second_line = (
        f"shiftright({occurrence}, {_POSITION_BITS}) & {2**line_bits - 1}"
        for occurrence in ("run", "first", "second")
    )
    # Salt n-grams past the position limit, or every line that a very long line quotes would end up
    # in the same bucket.
    salt = f"IF({_place('first')} = {_MAX_POSITION}, coalesce(rank, {second_line}), -1)"
    bucket = f"xxhash64({first_line}, {salt}) & {2**_TIER_BIT - 2**_OFFSET_BITS}"
    offset = f"nullif({_place('run')}, {_MAX_POSITION}) - {_place('first')} + {2**_POSITION_BITS}"
    packed = f"shiftleft(tier, {_TIER_BIT}) | ({bucket}) | coalesce({offset}, 0)"

    def run_pass(pass_index: int) -> DataFrame:
        ngrams = matching.runs(lines).where(F.pmod("key", F.lit(_PASSES)) == pass_index)
        ngrams = _find_repeated_ngrams(
            frequent.attach(ngrams, ["key"], "left"), n_words // _PASSES, line_bits
        )
        return store(ngrams.selectExpr(f"{line} AS line", f"{packed} AS mark"))

    return reduce(DataFrame.union, map(run_pass, range(_PASSES)))


def _get_ngram_shuffle_settings(spark: SparkSession, n_words: int) -> dict[str, str]:
    """Return n-gram shuffle settings for `n_words`, keeping any smaller session task sizes."""
    n_partitions = max(
        get_shuffle_partitions(spark), n_words // (_PASSES * _NGRAMS_PER_TASK)
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {
        name: str(min(parse_bytes(spark.conf.get(name)), _TASK_BYTES))
        for name in _TASK_SIZE_SETTINGS
    }
    return {
        **_ARRAY_SETTINGS,
        **sizes,
        "spark.sql.shuffle.partitions": str(n_partitions),
    }


def _find_repeated_ngrams(
    ngrams: DataFrame, n_ngrams: int, line_bits: int
) -> DataFrame:
    """Return ranked or repeated n-grams with their `tier` and `first` and `second` occurrences.

    Each occurrence is shuffled as one integer (`run`) packing the high bits of its key, its line id
    and its position. Collisions in those key bits only add candidates. Sorting makes equal n-grams
    adjacent, so a few lookaheads from the first one determine the tier.
    """

    def equals_first(ngram: str) -> str:
        return f"shiftright(first ^ {ngram}, {low_bits}) <=> 0"

    def repeats_at(offset: int) -> str:
        return equals_first(f"get(runs, place + {offset})")

    low_bits = line_bits + _POSITION_BITS
    # With fewer key bits remaining, arrays must be shorter to limit collisions.
    # Keys in the same pass share their lowest bits, so using those bits would leave arrays empty.
    n_arrays = n_ngrams // min(_NGRAMS_PER_ARRAY, 2 ** (56 - low_bits)) + 1
    array_id = f"((key & {2**low_bits - 1}) DIV {_PASSES}) % {n_arrays}"
    key_prefix = f"shiftleft(shiftright(key, {low_bits}), {low_bits})"
    arrays = (
        ngrams.selectExpr(
            "rank",
            f"IF(rank IS NULL, {array_id}, spark_partition_id()) AS array",
            f"{key_prefix} | {_OCCURRENCE_EXPR} AS run",
        )
        .groupBy("array", "rank")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )
    cases = " ".join(
        f"WHEN NOT {repeats_at(n)} THEN {tier}" for tier, n in enumerate(_TIER_COUNTS)
    )
    tier = f"coalesce(shiftright(rank, {_TIER_BIT}), CASE {cases} ELSE {len(_TIER_COUNTS)} END)"
    max_count = f"coalesce(get(array{_TIER_COUNTS}, int(tier)), size(runs))"
    return (
        arrays.selectExpr("*", "posexplode_outer(runs) AS (place, first)")
        .where(f"IF(rank IS NULL, {repeats_at(1)} AND NOT {repeats_at(-1)}, place = 0)")
        .selectExpr("*", f"{tier} AS tier", "get(runs, place + 1) AS second")
        .selectExpr("*", f"explode(slice(runs, place + 1, {max_count})) AS run")
        .where(f"rank IS NOT NULL OR {equals_first('run')}")
        .selectExpr("run", "rank", "tier", "coalesce(rank, first) AS first", "second")
    )


def _assign_buckets(
    lines: DataFrame, shared_ngrams: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Assign each `line` to the bucket `key` of every n-gram that passes the prefix filter.

    An n-gram passes if it could be the rarest one the line shares with a similar line. `at` is null
    unless all of the line's n-grams with that key have the same known offset.
    """
    most_frequent_first = (
        Window.partitionBy("line")
        .orderBy(F.desc("key"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    line_ngrams = (
        shared_ngrams.repartition("line")
        .groupBy("line")
        .agg(F.collect_list("mark").alias("marks"))
    )
    offset = f"int(mark & {2**_OFFSET_BITS - 1})"
    common_offset = (
        f"IF(min({offset}) = max({offset}), nullif(min({offset}), 0), NULL) AS at"
    )
    return store(
        line_ngrams.join(lines.select("line", "n_words").hint("shuffle_hash"), "line")
        .where(F.size("marks") >= matching.common_runs())
        .selectExpr("line", "n_words", "explode(marks) AS mark")
        .groupBy("line", "n_words", F.shiftright("mark", _OFFSET_BITS).alias("key"))
        .agg(F.count("*").alias("n_runs"), F.expr(common_offset))
        .withColumn("place", F.sum("n_runs").over(most_frequent_first))
        .where(F.col("place") >= matching.common_runs())
        .select("line", "key", "at", "n_words")
    )


def _filter_candidate_lines(
    lines: DataFrame, pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the lines that appear in `pairs` or `members`."""
    paired_ids = pairs.selectExpr("explode(array(line, other_line)) AS line")
    candidate_ids = store(paired_ids.union(members.select("line")).distinct())
    return store(
        prefilter_by_keys(lines, candidate_ids, "line").join(candidate_ids, "line")
    )


def _build_word_bitmaps(lines: DataFrame) -> DataFrame:
    """Return each `line` with `n_words` and bitmaps of its words, heavy hitters and repeats.

    `beyond_words` is the word count minus the number of bits set in the word bitmap.
    `beyond_repeats` also subtracts the bits set in the repeat bitmap.
    """
    repeat_count = " + ".join(
        f"int(code <=> get(codes, at - {lag + 1}))" for lag in range(_REPEATS)
    )
    bits = (
        lines.selectExpr("line", "n_words", "sort_array(codes) AS codes")
        .selectExpr("*", "posexplode_outer(codes) AS (at, code)")
        .selectExpr(
            *("line", "n_words", "code", f"code % {64 * len(_BITMAP_COLUMNS)} AS bit"),
            f"code <=> get(codes, at + int(n_words DIV {_HEAVY_ONE_IN})) AS is_heavy",
            f"{repeat_count} AS repeat",
        )
        .selectExpr(
            "*",
            f"pmod(hash(code, repeat), {64 * len(_REPEAT_BITMAP_COLUMNS)}) AS repeat_bit",
        )
    )
    agg_exprs = (
        f"bit_or(IF({condition} AND shiftright({bit}, 6) = {i}, shiftleft(1L, {bit}), 0L)) AS {name}"
        for condition, bit, columns in (
            ("true", "bit", _BITMAP_COLUMNS),
            ("is_heavy", "bit", _HEAVY_BITMAP_COLUMNS),
            ("repeat > 0", "repeat_bit", _REPEAT_BITMAP_COLUMNS),
        )
        for i, name in enumerate(columns)
    )
    return (
        bits.groupBy("line", "n_words")
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "beyond_words", F.col("n_words") - sum(map(F.bit_count, _BITMAP_COLUMNS))
        )
        .withColumn(
            "beyond_repeats",
            F.col("beyond_words") - sum(map(F.bit_count, _REPEAT_BITMAP_COLUMNS)),
        )
    )


def _mark_bitmaps_non_nullable(df: DataFrame) -> DataFrame:
    """Mark the bitmaps and `n_words` as non-nullable to shorten the filter's generated code."""
    columns = (
        *_BITMAP_COLUMNS,
        *_HEAVY_BITMAP_COLUMNS,
        *_REPEAT_BITMAP_COLUMNS,
        "n_words",
    )
    return df.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})


def _position_offset() -> Column:
    return F.col("at") - F.col("other_at")


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *[name if name == "key" else f"other_{name}" for name in rows.columns]
    )


def _cluster_similar_lines(
    candidates: DataFrame,
    pivot_pairs: DataFrame,
    non_pivots: DataFrame,
    matching: LineMatchConfig,
) -> DataFrame:
    """Return each candidate `line` with `first` and its connected component (`group`).

    To avoid an all-pairs comparison, each line is first compared with one pivot per bucket, which
    connects most large clusters of near-duplicates. A cluster that doesn't match its pivot is
    connected by probing with a sample of its lines before all its pairs are enumerated. Pairs
    within a group cannot change the components, so the final round, which compares all lines with
    those in other groups, makes the result exact.
    """
    encoded_lines = candidates.select("line", code_string("codes").alias("spelling"))
    features, n_lines = store_and_count(
        _build_word_bitmaps(candidates).join(encoded_lines, "line")
    )
    pairs = pivot_pairs.join(features, "line").join(
        _add_other_prefix(features), "other_line"
    )
    pairs = pairs.where(matching.are_candidates(F.lit(None)) & matching.are_similar())
    edges = store(pairs.selectExpr("line AS group", "other_line AS other_group"))
    lines = _merge_groups(
        candidates.selectExpr("line", "first", "line AS group"), edges
    )
    buckets = _build_mixed_buckets(non_pivots, lines, features)
    for interval in _early_sampling_intervals(buckets.most_loose):
        edges, n_edges = _find_group_edges(buckets, features, interval, matching)
        # Defer merging while the estimated total edge count doesn't exceed the line count; the
        # final round will find these edges.
        if n_edges * interval > n_lines:
            lines = _merge_groups(lines, edges)
            buckets = _build_mixed_buckets(buckets.members, lines, features)
    if not buckets.most_words:
        return lines
    edges, n_edges = _find_group_edges(buckets, features, 1, matching)
    return _merge_groups(lines, edges) if n_edges else lines


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each non-pivot member with its bucket's pivot (smallest line id) as `other_line`."""
    pivots = members.groupBy("key").agg(
        *(
            F.min_by(name, "line").alias(f"other_{name}")
            for name in ("line", "at", "n_words")
        ),
        F.count("*").alias("n_members"),
    )
    pivots = store(pivots.where("n_members > 1"))
    return store(members.join(pivots, "key").where("line != other_line"))


@dataclass(frozen=True)
class _Buckets:
    """Bucket members, with the maximum loose line count, large cluster size and line length."""

    members: DataFrame
    most_loose: int
    most_crowded: int
    most_words: int


def _tile_count_sql(n_lines: str) -> str:
    """Return SQL for the tile count. Tile size and count both grow with sqrt(`n_lines`)."""
    return f"int(ceil(sqrt({n_lines} / {_CROWD_LINES})))"


def _build_mixed_buckets(
    members: DataFrame, lines: DataFrame, features: DataFrame
) -> _Buckets:
    """Return the members of multi-group buckets with their `features`, `group` and `previous` key.

    Each large cluster in a bucket is hash-partitioned into tiles, as are the bucket's loose lines,
    whose `crowd_lines` is 0. `previous` also encodes the offset between that key's n-gram and this
    one, since lines compared at one shift must be compared again at another. `spelling` is null for
    very long lines.
    """
    members = store(
        members.select("key", "line", "at").join(lines.select("line", "group"), "line")
    )
    groups = store(
        members.groupBy("key", "group").agg(F.count("*").alias("crowd_lines"))
    )
    is_large_cluster = F.col("crowd_lines") >= _CROWD_LINES
    n_loose = F.sum(F.when(is_large_cluster, 0).otherwise(F.col("crowd_lines"))).alias(
        "loose_lines"
    )
    mixed = (
        groups.groupBy("key")
        .agg(F.count("*").alias("n_groups"), n_loose)
        .where("n_groups > 1")
    )
    window = Window.partitionBy("line").orderBy(F.desc("key"))
    prev_key, prev_offset = (F.lag(name).over(window) for name in ("key", "at"))
    has_usable_prev = prev_key.isNotNull() & (prev_offset.isNull() | F.isnotnull("at"))
    new_columns = {
        "previous": F.when(
            has_usable_prev, F.xxhash64(prev_key, F.col("at") - prev_offset)
        ),
        "tile": F.expr(
            f"pmod(hash(line), {_tile_count_sql('coalesce(crowd_lines, loose_lines)')})"
        ),
        "crowd_lines": F.coalesce("crowd_lines", F.lit(0)),
    }
    members = store(
        members.join(store(mixed.drop("n_groups")), "key")
        .join(groups.where(is_large_cluster), ["key", "group"], "left")
        .withColumns(new_columns)
        .join(features, "line")
        .withColumn(
            "spelling", F.when(F.col("n_words") <= _LONG_WORDS, F.col("spelling"))
        )
    )
    maxima = members.agg(*map(F.max, ("loose_lines", "crowd_lines", "n_words"))).first()
    return _Buckets(
        _mark_bitmaps_non_nullable(members), *(value or 0 for value in maxima)
    )


def _early_sampling_intervals(n_loose: int) -> Iterator[int]:
    """Yield the sampling interval (one probe per N lines) for each round before the final one."""
    if n_loose >= _FIRST_STARTS * _SWEEP_GROWTH:
        yield n_loose // _FIRST_STARTS
    interval = n_loose
    while (interval := interval // _SWEEP_GROWTH) >= _SPARSE_ONE_IN:
        yield interval


def _find_group_edges(
    buckets: _Buckets,
    features: DataFrame,
    sample_interval: int,
    matching: LineMatchConfig,
) -> tuple[DataFrame, int]:
    """Return edges between groups and their count, probing with one in `sample_interval` lines.

    Lines in the same bucket are compared unless their `previous` key already covers the pair. Only
    the final round probes large clusters, and each probe stops at its first match, since further
    edges would be redundant.
    """
    is_new_pair = F.expr(
        "group != other_group AND (previous = other_previous) IS NOT TRUE"
    )
    is_candidate = is_new_pair & matching.are_candidates(_position_offset())
    is_match = is_candidate & matching.within_edits()
    probe_clusters = sample_interval == 1 and buckets.most_crowded > 0
    edges = [
        _find_loose_pairs(buckets.members, sample_interval, is_match).select(
            *_ENDPOINT_COLUMNS
        )
    ]
    if probe_clusters:
        edges.append(
            _find_cluster_pairs(buckets.members, is_match, "semi").select(
                "group", "to_group"
            )
        )
    if buckets.most_words > _LONG_WORDS:
        is_long_enough = F.col("n_words") > _LONG_WORDS * matching.min_percent // 100
        members = buckets.members.where(is_long_enough)
        is_unverified = (
            F.expr(f"greatest(n_words, other_n_words) > {_LONG_WORDS}") & is_candidate
        )
        pair_dfs = [_find_loose_pairs(members, sample_interval, is_unverified)]
        if probe_clusters:
            pair_dfs.append(_find_cluster_pairs(members, is_unverified, "inner"))
        columns = ("line", "other_line", *_ENDPOINT_COLUMNS)
        pairs = reduce(DataFrame.union, (df.select(*columns) for df in pair_dfs))
        texts = features.where(is_long_enough).select("line", "n_words", "spelling")
        pairs = (
            store(pairs.distinct())
            .join(texts, "line")
            .join(_add_other_prefix(texts), "other_line")
        )
        edges.append(pairs.where(matching.are_similar()).select(*_ENDPOINT_COLUMNS))
    return store_and_count(reduce(DataFrame.union, edges))


def _find_loose_pairs(
    members: DataFrame, sample_interval: int, condition: Column
) -> DataFrame:
    """Return same-bucket pairs of lines outside large clusters that satisfy `condition`.

    One in `sample_interval` lines is used as a probe.
    """
    loose_lines = members.where(f"crowd_lines = 0 AND loose_lines > {sample_interval}")
    if sample_interval == 1:
        # When every line is a probe, each pair only needs to be checked in one direction.
        last_tile = "tile"
        condition = F.expr("tile != to_tile OR other_line < line") & condition
    else:
        last_tile = f"{_tile_count_sql('loose_lines')} - 1"
    sampled = loose_lines.where(f"pmod(xxhash64(line), {sample_interval}) = 0")
    probes = sampled.selectExpr("*", f"explode(sequence(0, {last_tile})) AS to_tile")
    return _join_within_tiles(probes, loose_lines, condition, "inner")


def _find_cluster_pairs(members: DataFrame, condition: Column, how: str) -> DataFrame:
    """Join each line on `condition` to the lines of the large clusters (`to_group`) in its bucket.

    A line probes only clusters larger than its own, with ties broken by group id.
    """
    clustered = members.where("crowd_lines > 0")
    columns = ("crowd_lines", "group", "tile")
    tiles = store(
        clustered.selectExpr(
            "key", *(f"{name} AS to_{name}" for name in columns)
        ).distinct()
    )
    probes = prefilter_by_keys(members, tiles, "key").join(tiles, "key")
    probes = probes.where("array(crowd_lines, group) < array(to_crowd_lines, to_group)")
    return _join_within_tiles(
        probes, clustered, F.expr("to_group = other_group") & condition, how
    )


def _join_within_tiles(
    probes: DataFrame, members: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join each probe on `condition` to the `members` in tile `to_tile` of its bucket."""
    same_tile = F.expr("to_key = key AND to_tile = other_tile")
    # A broadcast join would run all comparisons in the few tasks that read the probes.
    targets = _add_other_prefix(members).hint("merge")
    return probes.withColumnRenamed("key", "to_key").join(
        targets, same_tile & condition, how
    )


def _merge_groups(lines: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Merge the groups connected by the (`group`, `other_group`) pairs in `group_edges`."""
    edges = group_edges.select(
        F.greatest(*_ENDPOINT_COLUMNS).alias("high"),
        F.least(*_ENDPOINT_COLUMNS).alias("low"),
    )
    components = Lookup.build(
        connected_components(edges).toDF("group", "merged"), as_table=True
    )
    joined = components.attach(lines, ["group"], "left")
    return store(
        joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")
    )


def _get_retained_positions(lines: DataFrame, grouped: DataFrame) -> DataFrame:
    """Return the line numbers to keep for each `doc`.

    A distinct line's first occurrence is kept unless its group has an earlier one.
    """
    earliest = store(grouped.groupBy("group").agg(F.min("first").alias("earliest")))
    duplicates = grouped.join(earliest, "group").where("first != earliest")
    first_occurrences = lines.selectExpr(
        "first.doc", "first.line_no", "int(NULL) AS dropped"
    )
    return store(
        first_occurrences.union(
            duplicates.selectExpr("first.doc", "NULL", "first.line_no")
        )
        .repartition("doc")
        .groupBy("doc")
        .agg(
            F.array_except(F.collect_list("line_no"), F.collect_list("dropped")).alias(
                "kept"
            )
        )
    )


def _rebuild_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Rebuild each text from the lines at its `kept` positions and any lines without words."""
    wordless = F.transform(
        "lines", lambda line, pos: F.when(~line.rlike(WORD_CHARACTER), pos)
    )
    rows = (
        pack_documents(docs)
        .join(positions, "doc", "left")
        .withColumns(
            {"lines": F.split("row.text", "\n"), "kept": F.coalesce("kept", F.array())}
        )
        .withColumn("wordless", F.array_compact(wordless))
    )
    retained = F.sort_array(F.concat("kept", "wordless"))
    n_lines = F.coalesce(
        F.array_size("lines") - F.array_size("wordless"), F.lit(0)
    ).cast("long")
    return unpack_documents(
        rows,
        text=F.array_join(F.transform(retained, lambda pos: F.col("lines")[pos]), "\n"),
        n_lines=n_lines,
        n_removed=n_lines - F.size("kept"),
    )

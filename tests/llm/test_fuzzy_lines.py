"""Test fuzzy line deduplication against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import pytest
import regex
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_documents_df,
    edit_distance,
    replace_random_words,
    reference_components,
    in_order,
    random_words,
    collect_sorted_tuples,
)
from wardline import session
from wardline.llm import fuzzy_lines
from wardline.llm.fuzzy_lines import (
    LineMatchConfig,
    drop_repeated_lines,
    line_fingerprints,
)


def normalise_line(line):
    return tuple(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", regex.sub("[0-9]", "0", line).lower())
    )


def brute_force(rows, matching):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalise_line(line), (doc_id, line_no))
    first_seen.pop((), None)

    def is_near_duplicate(left, right):
        scaled_max_edits = (100 - matching.min_percent) * max(len(left), len(right))
        return 100 * edit_distance(left, right) <= scaled_max_edits

    components = reference_components(
        first_seen,
        (pair for pair in combinations(first_seen, 2) if is_near_duplicate(*pair)),
    )
    retained_positions = {
        min(map(first_seen.get, component)) for component in components.values()
    }
    assert len(retained_positions) < len(first_seen) - 30
    for doc_id, text in rows:
        lines = enumerate(text.split("\n"))
        retained_lines = [
            line
            for n, line in lines
            if (doc_id, n) in retained_positions or not normalise_line(line)
        ]
        yield doc_id, "\n".join(retained_lines)


def make_corpus():
    """Build a corpus with near-duplicate clusters, a chain of edits, and reordered words."""
    rng = random.Random(1)
    chain = [random_words(2, 40)]
    base_words = random_words(1, 25)
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 1))
    lines = [
        *(replace_random_words(base_words, seed, seed % 5) for seed in range(70)),
        *(replace_random_words(base_words[::-1], seed, seed % 3) for seed in range(30)),
        *chain,
        *(random_words(seed, seed % 9, vocabulary=4) for seed in range(60)),
    ]
    rng.shuffle(lines)
    texts = ("\n".join(map(" ".join, lines[start::50])) for start in range(50))
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "matching", [LineMatchConfig(), LineMatchConfig(90), LineMatchConfig(50)]
)
def test_keeps_first_line_of_each_connected_component(
    spark, spark_without_broadcasts, matching
):
    session = spark if matching == LineMatchConfig() else spark_without_broadcasts
    result = drop_repeated_lines(make_documents_df(session, make_corpus()), matching)
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        brute_force(make_corpus(), matching)
    )


def test_removes_copies_at_edit_threshold_but_not_beyond(spark):
    texts, expected = [], []
    for length in (*range(4, 42), 100, 700):
        for edit_type in ("replace", "delete", "insert"):
            for extra_edits in (0, 1):
                words = random_words(len(texts), length, vocabulary=10**9)
                # Evenly spaced edits leave the fewest word n-grams intact.
                edited = list(words)
                n_edits = length // (4 if edit_type == "insert" else 5) + extra_edits
                for edit in range(n_edits, 0, -1):
                    pos = edit * length // (n_edits + 1)
                    edited[pos : pos + (edit_type != "insert")] = (
                        [] if edit_type == "delete" else ["different"]
                    )
                texts.append(f"{' '.join(words)}\n{' '.join(edited)}")
                expected.append(1 - extra_edits)
    result = drop_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_tuples(result, "doc_id", "n_removed") == list(
        enumerate(expected)
    )


def test_lines_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    materialize = session.materialize
    compared_lines = set()

    def materialize_spy(*args):
        materialized_df = materialize(*args)
        if "bits_0" in materialized_df.columns:
            compared_lines.update(collect_sorted_tuples(materialized_df, "line"))
        return materialized_df

    monkeypatch.setattr(session, "materialize", materialize_spy)
    unique_words = [random_words(seed, 40, vocabulary=10**9) for seed in range(300)]
    lines = [
        [*random_words(1, 7), *(words if n % 3 else words[:8] * 9)]
        for n, words in enumerate(unique_words)
    ]
    texts = map(" ".join, [*lines, replace_random_words(lines[1], 1, 9)])
    result = drop_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_tuples(result.where("n_removed > 0"), "doc_id") == [(300,)]
    assert len(compared_lines) == 2


def test_cluster_dissimilar_to_pivot_is_connected_without_all_pairs(spark, monkeypatch):
    connected_components = fuzzy_lines.connected_components
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(fuzzy_lines, "connected_components", connected_components_spy)
    # Two clusters contain the same passage at different offsets, so they share buckets and pivots.
    unique_words = [random_words(seed, 10, vocabulary=10**9) for seed in range(800)]
    lines = [
        [*words[:pos], *random_words(1, 40), *words[pos:]]
        for words, pos in zip(unique_words, [1, 9] * 400)
    ]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, lines)))
    assert collect_sorted_tuples(result.where("n_removed = 0"), "doc_id") == [
        (0,),
        (1,),
    ]
    assert sum(edge_counts) < 20 * len(lines)


@pytest.fixture
def most_rows_stored(monkeypatch):
    """Return a getter for the max row count of tables materialized so far with given columns."""
    materialize = session.materialize
    materialized_dfs = []

    def materialize_spy(*args):
        materialized_dfs.append(materialize(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr(session, "materialize", materialize_spy)
    return lambda *columns: max(
        df.count() for df in materialized_dfs if set(columns) <= set(df.columns)
    )


def test_clusters_with_shared_passage_at_opposite_ends_are_not_paired(
    spark, most_rows_stored
):
    unique_words = [random_words(seed, 10, vocabulary=10**9) for seed in range(200)]
    passage = random_words(1, 40)
    lines = [
        words + passage if n % 2 else passage + words
        for n, words in enumerate(unique_words)
    ]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, lines)))
    assert collect_sorted_tuples(result.where("n_removed = 0"), "doc_id") == [
        (0,),
        (1,),
    ]
    assert most_rows_stored("group", "other_group") < 20 * len(lines)


def test_shared_passage_with_reused_words_does_not_pair_dissimilar_lines(
    spark, most_rows_stored
):
    rng = random.Random(1)
    passage = random_words(1, 60)
    lines = [
        [*rng.sample(passage, 15), *passage, *random_words(seed, 15, vocabulary=10**9)]
        for seed in range(200)
    ]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, lines)))
    assert result.where("n_removed > 0").isEmpty()
    assert most_rows_stored("group", "other_group") < len(lines)


def test_passage_shared_by_few_lines_creates_one_bucket(spark, most_rows_stored):
    lines = [
        [*random_words(1, 300), last_word] for last_word in ("one", "two", "three")
    ]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, lines)))
    assert collect_sorted_tuples(result, "doc_id", "n_removed") == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]
    assert most_rows_stored("key", "other_line") == 2


@pytest.mark.parametrize("copies", [18, 200])
def test_near_duplicate_lines_create_few_buckets(spark, most_rows_stored, copies):
    lines = [
        replace_random_words(random_words(1, 200), seed, 3) for seed in range(copies)
    ]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, lines)))
    assert collect_sorted_tuples(result.where("n_removed = 0"), "doc_id") == [(0,)]
    assert most_rows_stored("key", "other_line") < 5 * copies


def test_line_joins_cluster_without_materializing_all_edges(spark, most_rows_stored):
    def make_line(seed, n_replacements, suffix_length):
        suffix = random_words(seed, suffix_length, vocabulary=10**9)
        suffix[1:7:2] = random_words(f"kind {seed % 5}", 3)
        return replace_random_words(random_words(1, 40), seed, n_replacements) + suffix

    # A borderline line just meets the threshold for the fifth of the cluster sharing `seed % 5`.
    cluster = [make_line(seed, 0, 10) for seed in range(700)]
    borderline = [make_line(seed, 2, 11) for seed in range(700, 900)]
    dissimilar = [make_line(seed, 2, 14) for seed in range(900, 920)]
    lines = [*cluster, *borderline, *dissimilar]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, lines)))
    assert collect_sorted_tuples(result.where("n_removed = 0"), "doc_id") == [
        (n,) for n in (0, *range(900, 920))
    ]
    assert most_rows_stored("group", "other_group") < 10 * len(lines)


@pytest.mark.parametrize("long_words", [24, 25, 100])
def test_small_clusters_and_tiles_match_brute_force(spark, monkeypatch, long_words):
    monkeypatch.setattr(fuzzy_lines, "_CROWD_LINES", 3)
    monkeypatch.setattr(fuzzy_lines, "_LONG_WORDS", long_words)
    centres = [replace_random_words(random_words(1, 26), seed, 3) for seed in range(12)]
    lines = [
        replace_random_words(centres[seed % 12], -seed, seed % 5)[seed % 7 // 3 :]
        for seed in range(200)
    ]
    rows = list(enumerate(map(" ".join, lines)))
    result = drop_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        brute_force(rows, LineMatchConfig())
    )


def test_punctuation_and_whitespace_only_delimit_words(spark):
    rng = random.Random(1)
    alphabets = ["aÉ ,.", "aB7 ,.|\t", "aΩ\u0301漢𝒜😀²[]^ ."]
    lines = ["".join(rng.choices(alphabet, k=7)) for alphabet in alphabets * 400]
    actual = collect_sorted_tuples(
        line_fingerprints(make_documents_df(spark, ["\n".join(lines)])),
        "line_no",
        "plain",
    )
    normalised = enumerate(" ".join(normalise_line(line)) for line in lines)
    assert actual == [(line_no, text) for line_no, text in normalised if text]


@pytest.mark.parametrize("matching", [LineMatchConfig(), LineMatchConfig(65)])
def test_shifted_and_repeated_passages_match_brute_force(spark, matching):
    rng, lines = random.Random(1), []
    for seed in range(240):
        # The first few passages appear in many lines; the rest are rare.
        passage = random_words(seed % 3 if seed % 2 else seed % 22, 9) * (1 + seed % 3)
        words = (
            random_words(seed, rng.randrange(7), 6)
            + passage
            + random_words(-seed, rng.randrange(7), 6)
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = random_words(
                rng.random(), rng.randrange(3), 6
            )
        lines.append(" ".join(words))
    rows = list(enumerate(lines))
    result = drop_repeated_lines(make_documents_df(spark, rows), matching)
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        brute_force(rows, matching)
    )


def test_long_lines_match_at_max_shift_and_on_trailing_ngrams_alone(spark):
    texts = []
    for seed, shift in enumerate((300, 301)):
        words = random_words(seed, 1500, vocabulary=10**9)
        texts += [words, words[shift:]]
    words = random_words(2, 1500, vocabulary=10**9)
    texts += [words, [word for pos, word in enumerate(words) if pos % 4 or pos >= 1200]]
    result = drop_repeated_lines(make_documents_df(spark, map(" ".join, texts)))
    assert collect_sorted_tuples(result.where("n_removed > 0"), "doc_id") == [
        (1,),
        (5,),
    ]


def test_highly_repetitive_lines_match_brute_force(spark):
    lines = [
        [
            word
            for word in random_words(seed, 2 + seed % 5, vocabulary=9)
            for _ in range(3 + seed % 7)
        ]
        for seed in range(70)
    ]
    copies = [
        replace_random_words(words, n, len(words) // 5 + (n % 4 == 0))
        for n, words in enumerate(lines)
    ]
    shifted = [
        words[len(words) // 5 :] + ["other"] * (len(words) // 9) for words in lines[:20]
    ]
    suffix_replaced = [
        words[: -(len(words) // 5)] + ["other"] * (len(words) // 5)
        for words in lines[20:50]
    ]
    rows = list(enumerate(map(" ".join, [*lines, *copies, *shifted, *suffix_replaced])))
    result = drop_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        brute_force(rows, LineMatchConfig())
    )


def test_fingerprints_cover_all_words_regardless_of_line_length(spark):
    long_lines = [
        " ".join(random_words(1, n_words, vocabulary=10**9))
        for n_words in (3500, 30_000)
    ]
    lines = ["Déjà vu, ÉTÉ.µ ß", "Page 12: «Ωmega»", *long_lines]
    docs = make_documents_df(spark, [(0, "\n".join(lines))] * 3, partitions=1)
    actual = set(
        collect_sorted_tuples(line_fingerprints(docs), "line_no", "plain", "line_hash")
    )
    normalised = [" ".join(normalise_line(line)) for line in lines]
    assert [(text, line_hash % 2**64) for _, text, line_hash in sorted(actual)] == [
        (text, xxh64_intdigest(text.encode(), seed=42)) for text in normalised
    ]


def test_handles_edge_case_rows(spark):
    long_line = random_words(1, 200_000, vocabulary=10**6)
    cases = [
        (
            (-2, "© 2023 Acme, Inc.\n\n---\nfirst"),
            ("© 2023 Acme, Inc.\n\n---\nfirst", 2, 0),
        ),
        ((-1, "2024 ACME inc\r\n\n---\nsecond\nSecond!"), ("\n---\nsecond", 3, 2)),
        *[((20, "twin\nfirst"), ("twin", 2, 1))] * 2,
        ((20, "same id"), ("same id", 1, 0)),
        ((None, "twin\nno id"), ("no id", 2, 1)),
        ((21, " ".join(long_line)), (" ".join(long_line), 1, 0)),
        ((22, " ".join(replace_random_words(long_line, 1, 5))), ("", 1, 1)),
        *(((n, text), (text, int(n > 2), 0)) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows = drop_repeated_lines(
        make_documents_df(spark, [input_row for input_row, _ in cases])
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in rows]
    assert in_order(actual) == in_order(
        (input_row[0], *expected) for input_row, expected in cases
    )
    assert_preserves_extra_columns(rows)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []

"""Test the Jaccard similarity join against an all-pairs comparison. All texts are synthetic."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_documents_df,
    replace_random_words,
    reference_components,
    in_order,
    random_words,
    split_on_whitespace,
    collect_sorted_tuples,
)
from wardline.llm.jaccard import Similarity, drop_near_duplicates, similarity_groups
from wardline.llm.set_skipping import (
    IndexList,
    ShingleSet,
    summarize_links,
    min_required_overlap,
    find_similar_pairs,
)


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def shingles(text, length):
    words = split_on_whitespace((text or "").encode().lower().decode())
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def brute_force(rows, similarity):
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], similarity.min_percent)
    ]
    for row_index, component in reference_components(range(len(rows)), links).items():
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        n_links = sum(row_index in link for link in links)
        yield rows[row_index][0], len(sets[row_index]), min(ids, default=None), n_links


def make_corpus():
    """Build a corpus with near-duplicates, a chain of edits, shared boilerplate and tiny sets."""
    rng = random.Random(1)
    chain = [random_words(2, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(
            replace_random_words(random_words(1, 120), seed, seed % 4)[: 120 - seed % 7]
            for seed in range(80)
        ),
        *chain,
        *(
            random_words(3, 60) + random_words(seed, seed % 12)
            for seed in range(100, 130)
        ),
        *(random_words(seed, rng.randrange(1, 14), vocabulary=2) for seed in range(60)),
        *(random_words(seed, 80) for seed in range(200, 220)),
    ]
    texts = [
        *map(" ".join, texts),
        " ".join(chain[0]).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [*rows, *rows[:5], (None, texts[6]), (None, "alone"), (3, texts[9])]


def as_shingle_set(set_id, members):
    return ShingleSet(
        set_id, len(members), 1, set_id % 2, sorted(members), range(len(members))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 40), max_size=6), max_size=25), st.integers(1, 100)
)
def test_skipping_finds_each_similar_pair_exactly_once(changes, percent):
    sets = sorted((set(range(10, 35)) ^ change for change in changes), key=len)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    shingle_sets = [
        as_shingle_set(set_id, members) for set_id, members in enumerate(sets)
    ]
    for cross_only in (True, False):
        actual = list(find_similar_pairs(shingle_sets, percent, cross_only))
        expected = [(a, b) for a, b in similar_pairs if not cross_only or (a + b) % 2]
        assert sorted((right.set_id, left.set_id) for left, right in actual) == expected
    components = reference_components(range(len(sets)), similar_pairs)
    assert all(
        root == min(components[set_id]) for set_id, root, _ in summarize_links(actual)
    )


@given(st.integers(1, 5000), st.integers(0, 2000), st.integers(70, 100))
@settings(deadline=None, database=None)
def test_candidate_sets_share_a_partitioning_that_tolerates_their_difference(
    size, size_delta, percent
):
    larger_size = min(size + size_delta, 100 * size // percent)
    max_difference = (
        size + larger_size - 2 * min_required_overlap(size, larger_size, percent)
    )
    left_cuts, right_cuts = (
        dict(Similarity(3, percent).cuts(set_size)) for set_size in (size, larger_size)
    )
    assert any(
        min(left_cuts[cut], right_cuts[cut]) >= max_difference
        for cut in left_cuts.keys() & right_cuts.keys()
    )


def test_block_scan_stops_at_first_entry_failing_position_filter():
    index = IndexList()
    for set_id, (size, position) in enumerate(
        [(70, 0), (90, 6), (90, 5), (100, 12), (100, 11)]
    ):
        index.add(as_shingle_set(set_id, range(size)), position)
    assert [entry.set_id for entry in index.candidates(100, 0, percent=80)] == [2, 4]
    assert [entry.set_id for entry in index.candidates(100, 12, percent=80)] == [2]


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(3, 90),
        Similarity(5, 80, band_sets=7),
        Similarity(1, 50, band_shingles=900),
    ],
)
def test_groups_and_link_counts_match_brute_force_for_any_tiling(spark, similarity):
    rows = make_corpus()
    result = similarity_groups(make_documents_df(spark, rows), similarity)
    assert collect_sorted_tuples(result, *result.columns) == in_order(
        brute_force(rows, similarity)
    )


def test_many_copies_with_unique_suffixes_are_not_compared_pairwise(spark):
    page = " ".join(random_words(1, 40))
    result = similarity_groups(
        make_documents_df(spark, [page, *(f"{page} {n}" for n in range(30_000))])
    )
    assert collect_sorted_tuples(
        result.select("component_id", "n_links").distinct(), "*"
    ) == [(0, 30_000)]


def test_keeps_one_row_per_near_duplicate_group(spark_without_broadcasts):
    words = random_words(1, 14)
    long_doc = random_words(2, 50_000)
    rows = [
        *((5, words), (5, words), (6, words[:12]), (None, words), (7, words[:10])),
        *(
            (9, long_doc),
            (8, replace_random_words(long_doc, 1, 500)),
            (9, random_words(3, 9)),
        ),
    ]
    rows = [
        *((doc_id, " ".join(text)) for doc_id, text in rows),
        (10, None),
        (10, None),
        (11, ""),
    ]
    docs = make_documents_df(spark_without_broadcasts, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_preserves_extra_columns(deduped_rows := deduped_df.collect())
    assert sorted(row.doc_id for row in deduped_rows) == [5, 7, 8, 9, 10, 10, 11]


def test_handles_empty_input(spark):
    assert similarity_groups(make_documents_df(spark, [])).collect() == []

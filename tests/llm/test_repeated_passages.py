"""Test substring deduplication against a brute-force reference. All texts are synthetic."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_documents_df,
    replace_random_words,
    in_order,
    random_words,
    split_on_whitespace,
    collect_sorted_tuples,
)
from wardline.llm.repeated_passages import drop_repeated_passages, level_lengths


def brute_force(rows, window):
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_rank_by_ngram[tuple(words[start : start + window])] < rank:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def make_overlapping_texts(window):
    """Yield documents built from shared passages with lengths below, at and above the window size."""
    rng = random.Random(window)
    sources = [
        random_words(1, 400),
        random_words(2, 400, vocabulary=3),
        ["la"] * 400,
        ["to", "fro"] * 200,
    ]
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(100)
            length = window + rng.choice([-1, 0, 1, 30, window])
            passage = rng.choice(sources)[start : start + length]
            words += replace_random_words(passage, rng.random(), rng.choice([0, 0, 1]))
        yield rng.choice([doc_id, doc_id, doc_id, 7, None]), rng.choice(" \n\t").join(
            words
        )


def test_level_lengths_roughly_double_up_to_window_size():
    assert level_lengths(50) == [13, 25, 50]
    assert level_lengths(400) == [13, 25, 50, 100, 200, 400]
    assert level_lengths(2) == [1, 2]


@pytest.mark.parametrize("window", [2, 50, 101])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    long_doc_words = random_words(3, 30_000)
    rows = [*make_overlapping_texts(window), *enumerate(EDGE_CASE_TEXTS, 100)]
    rows += [
        *rows[:10],
        (200, " ".join(long_doc_words)),
        (201, " ".join(replace_random_words(long_doc_words, 1, 400))),
    ]
    result = drop_repeated_passages(make_documents_df(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in result
    ]
    assert in_order(actual) == in_order(brute_force(rows, window))
    assert_preserves_extra_columns(result)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, ["b c d", " a\n\nb  c\td \ne\n b c d", None, " x  y "]
    )
    assert collect_sorted_tuples(
        drop_repeated_passages(docs_df, 3), "doc_id", "text", "removed"
    ) == [
        (0, "b c d", []),
        (1, " a\n\ne\n ", [(1, 4), (5, 8)]),
        (2, None, []),
        (3, " x  y ", []),
    ]


@pytest.mark.parametrize("texts", [[], [None], [" ".join(random_words(1, 60) * 2)]])
def test_removes_nothing_when_no_candidates_remain(spark, texts):
    result = drop_repeated_passages(make_documents_df(spark, texts))
    assert collect_sorted_tuples(result, "text", "n_removed") == [
        (text, 0) for text in texts
    ]

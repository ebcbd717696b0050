"""Test spaced-seed decontamination against brute-force alignment. All texts are synthetic."""

from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_documents_df,
    random_words,
    collect_sorted_tuples,
)
from wardline.llm.decontamination import (
    OverlapConfig,
    benchmark_overlaps,
    drop_contaminated,
    mark_contaminated,
)

BENCHMARK_ITEM = random_words(1, 30)


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def longest_overlap(words, item):
    """Return (length, -start) of the earliest longest overlap with at most two mismatches."""
    overlaps = []
    for start in range(len(words)):
        for item_start in range(len(item)):
            matches = [a == b for a, b in zip(words[start:], item[item_start:])]
            mismatches = [pos for pos, is_match in enumerate(matches) if not is_match]
            overlaps.append(
                (mismatches[2] if len(mismatches) > 2 else len(matches), -start)
            )
    return max(overlaps)


def test_tolerates_two_mismatches_at_any_position_but_not_three(spark):
    mismatch_cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in mismatches else word
            for pos, word in enumerate(BENCHMARK_ITEM[5:18])
        )
        for mismatches in mismatch_cases
    ]
    marked_df = mark_contaminated(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [" ".join(BENCHMARK_ITEM)]),
    )
    expected = [
        (doc_id, len(mismatches) == 2)
        for doc_id, mismatches in enumerate(mismatch_cases)
    ]
    assert collect_sorted_tuples(marked_df, "doc_id", "contaminated") == expected


def test_overlaps_match_brute_force_alignment(spark_without_broadcasts):
    spark = spark_without_broadcasts
    texts = [random_words(seed, 13 + seed, vocabulary=3) for seed in range(40)]
    items = [
        random_words(seed, 13 + seed % 15, vocabulary=3) for seed in range(100, 112)
    ]
    expected = [
        (doc_id, item_id, -longest[1], longest[0])
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (longest := longest_overlap(words, item))[0] >= 13
    ]
    overlaps_df = benchmark_overlaps(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert len(expected) > 5
    assert (
        collect_sorted_tuples(
            overlaps_df, "doc_id", "item_id", "first_word", "overlap_words"
        )
        == expected
    )


def test_handles_edge_case_rows_and_short_benchmark_items(spark):
    short_item = random_words(2, 8)
    too_short_item = random_words(3, 7)
    items = [
        *EDGE_CASE_TEXTS[:4],
        *(
            (None, " ".join(item))
            for item in (BENCHMARK_ITEM, BENCHMARK_ITEM, short_item, too_short_item)
        ),
    ]
    contaminated_rows = [
        *[(20, ",\n".join(BENCHMARK_ITEM).upper())] * 2,
        (
            None,
            " ".join(
                [
                    *random_words(4, 100_000),
                    *BENCHMARK_ITEM[:20],
                    *random_words(5, 9),
                    *short_item,
                ]
            ),
        ),
    ]
    clean_rows = [
        *EDGE_CASE_TEXTS,
        (20, " ".join(too_short_item)),
        (21, " ".join([*short_item[:7], "other"])),
    ]
    docs = make_documents_df(spark, [*clean_rows, *contaminated_rows])
    contaminated_df = mark_contaminated(docs, make_benchmark_df(spark, items)).where(
        "contaminated"
    )
    actual = collect_sorted_tuples(
        contaminated_df, "doc_id", "n_items", "overlap_words"
    )
    assert actual == [(20, 1, 30), (20, 1, 30), (None, 2, 22)]

    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns and clean_df.count() == len(clean_rows)
    assert_preserves_extra_columns(clean_df.collect())


def test_handles_empty_inputs(spark):
    texts = [" ".join(BENCHMARK_ITEM)]
    assert (
        mark_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, texts)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, texts), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapConfig(masks=("1111111",))

"""Tests for the quality rules and rule cascade. All texts, including the insults, are synthetic."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_documents_df,
    random_words,
    collect_sorted_tuples,
)
from wardline.llm.quality import (
    RuleProfile,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from wardline.llm.quality_rules import MEASURES, RULES, Rule, Text

WORDS = random_words(1, 120)
CLEAN_TEXT = " ".join(WORDS)
LINES = [" ".join(WORDS[start : start + 10]) for start in range(0, 120, 10)]
REJECTED_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 2 + WORDS[40:100]),
    "repeated_lines": "\n".join([CLEAN_TEXT, *["menu"] * 4]),
    "dominant_word": " buy ".join(WORDS),
    "many_symbols": CLEAN_TEXT + "#" * 13,
    "few_letters": " ".join([*WORDS, *map(str, range(1000, 1031))]),
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "bullet_list": "\n".join(f" • {line}" for line in LINES),
    "teaser_list": "\n".join(f"{line}…" for line in LINES),
    "shouting": CLEAN_TEXT.upper(),
    "placeholder": f"Lorem ipsum {CLEAN_TEXT}",
    "abusive": f"{CLEAN_TEXT} you stupid, stupid Idiot!",
}


def get_failed_rules(text):
    return [rule.name for rule in RULES if rule.rejects(Text(text.encode()))]


@pytest.mark.parametrize("name", [rule.name for rule in RULES])
def test_rejected_text_fails_only_its_target_rule(name):
    assert get_failed_rules(REJECTED_TEXTS[name]) == [name]


@pytest.mark.parametrize(
    "text",
    [
        " ".join(WORDS[:50]),
        " ".join(WORDS[:25] * 2 + WORDS[25:75]),
        CLEAN_TEXT + "#" * 12,
        f"trash {CLEAN_TEXT} trash collection, trash day",
        CLEAN_TEXT.replace("w", "ж"),
    ],
)
def test_text_at_threshold_passes_all_rules(text):
    assert get_failed_rules(text) == []


def test_cascade_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, bool) for name in ("slow", "cheap", "echo", "rare", "idle")]
    outcomes = {
        frozenset({0}): 50,
        frozenset({1, 2}): 20,
        frozenset({3}): 1,
        frozenset(): 29,
    }
    cascade = RuleProfile(rules, [1000, 10, 12, 10, 5], outcomes).cascade()
    assert [rule.name for rule in cascade] == ["cheap", "rare", "slow", "idle", "echo"]


def test_profiled_cascade_short_circuits_before_slow_rule(spark):
    slow_rule = Rule("slow", lambda text: sum(range(200_000)) > 0)
    cheap_rule = Rule("cheap", lambda text: text.content.startswith(b"junk"))
    docs_df = make_documents_df(spark, [*["junk"] * 30, *["other"] * 10])
    assert (
        sum(
            profile_rules(
                docs_df, [slow_rule, cheap_rule], sample_size=20
            ).outcomes.values()
        )
        < 40
    )
    verdicts = set(
        collect_sorted_tuples(
            evaluate_quality(docs_df, [slow_rule, cheap_rule]), "text", "rejected_by"
        )
    )
    assert verdicts == {("junk", "cheap"), ("other", "slow")}


def test_metrics_match_hand_computed_values(spark):
    text = "a b c é#\na b c é#\n \n \n<x y> a b\ra b c é#\na b c é#"
    evaluated_df = evaluate_quality(make_documents_df(spark, [text, None, "a a a a"]))
    assert collect_sorted_tuples(evaluated_df, "doc_id", *MEASURES) == [
        (0, 4 + 4 + 8 + 4, 5 + 5 + 11 + 5, 6, 2, 16),
        (1, 0, 0, 0, 0, 0),
        (2, 4, 4, 0, 0, 4),
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    long_text = " ".join(random_words(2, 200_000))
    valid_rows = [(None, CLEAN_TEXT), (1, CLEAN_TEXT), (1, CLEAN_TEXT), (1, long_text)]
    docs_df = make_documents_df(spark, [*valid_rows, *EDGE_CASE_TEXTS])
    evaluated_df = evaluate_quality(docs_df.withColumnRenamed("id", "kept"))
    assert evaluated_df.columns.count("kept") == 1 and evaluated_df.count() == len(
        valid_rows
    ) + len(EDGE_CASE_TEXTS)
    assert collect_sorted_tuples(evaluated_df.where("kept"), "doc_id") == [
        (1,),
        (1,),
        (1,),
        (None,),
    ]

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        valid_rows
    )
    assert_preserves_extra_columns(filtered_df.collect())


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []

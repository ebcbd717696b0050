"""Tests for URL rules and the boosted-tree classifier. All URLs and labels are synthetic."""

import math
import random
import string

import pyarrow as pa
import pytest

from tests.llm.support import collect_sorted_tuples
from tests.support import physical_plan
from wardline.llm.queries import URL_RULES
from wardline.llm.url_filter import (
    UrlModel,
    UrlRule,
    classify_urls,
    label_by_host_words,
)

SYLLABLES = ["ba", "to", "ri", "ne", "la", "mo", "su", "de"]


def table(spark, urls, **extra_columns):
    return spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string()), **extra_columns})
    )


def make_labelled_urls(spark, seed, count):
    """Generate benign URLs and three kinds of blocked URLs, not separable by any single feature."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = (
            "".join(rng.choices(SYLLABLES, k=rng.randint(2, 6))) for _ in range(2)
        )
        noise = "".join(
            rng.choices(string.ascii_lowercase + string.digits, k=len(name) + 4)
        )
        benign_url = f"https://{name}.example/{page}{rng.choice(['', '/417', '?p=2'])}"
        blocked_urls = [
            f"http://{noise}.example/{page}",
            f"https://{name}-{page}-now.test/",
            f"https://{name}.example/r?a=1&b={noise}&c=3&d=4",
        ]
        rows.append(
            (benign_url, False)
            if rng.random() < 0.6
            else (rng.choice(blocked_urls), True)
        )
    urls, labels = zip(*rows)
    return table(spark, urls, blocked=labels)


def test_model_fitted_on_sample_classifies_held_out_urls_without_udf(spark):
    model = UrlModel.fit(make_labelled_urls(spark, 1, 3000), max_rows=1000)
    classified_df = classify_urls(
        make_labelled_urls(spark, 2, 1000).repartition(2), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 970
    assert classified_df.where("block_probability NOT BETWEEN 0 AND 1").count() == 0
    assert "UDF" not in physical_plan(classified_df)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://example.org:80/": ("example.org:80", "/", None, "block"),
        "x://com/fr/a\nb://org/": ("com", "/fr/a\nb://org/", "com/fr/", "allow"),
        "http://É.com/FR/": ("É.com", "/FR/", None, "block"),
        f"http://a.com/de/{'x' * 100_000}": (
            "a.com",
            f"/de/{'x' * 100_000}",
            "com/de/",
            "block",
        ),
        "example.org/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    extra_columns = dict.fromkeys(
        ["host", "row", "query", "url_length"], ["mine"] * 2 * len(cases)
    )
    rules = [*URL_RULES, UrlRule("block", "org")]
    rows = classify_urls(
        table(spark, [*cases, *cases], **extra_columns), UrlModel("1D"), rules
    ).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *cases.values()
    ] * 2
    assert {(row.row, row.query, row.url_length) for row in rows} == {("mine",) * 3}


def test_features_match_hand_computed_values(spark):
    expected = {
        "host_entropy": 1 + math.log2(3) / 2,
        "path_depth": 2,
        "parameters": 2,
        "digit_ratio": 2 / 30,
        "suffix_is_common": 0,
        "extension_length": 3,
    }
    urls_df = table(spark, ["http://aaa-.b/c/d.php?e=1&&f=2"])
    for feature, value in expected.items():
        assert classify_urls(
            urls_df, UrlModel(feature)
        ).first().block_probability == pytest.approx(value)


def test_weak_labels_match_only_whole_words_in_host(spark):
    urls = ["http://CASINO-7.example/", "http://roads.example/casino", None]
    labels = collect_sorted_tuples(
        label_by_host_words(table(spark, urls)), "url", "blocked"
    )
    assert [blocked for _, blocked in labels] == [True, False, False]


def test_insufficient_labels_produce_constant_model(spark):
    single_class_df = table(
        spark, ["a", "a", None, "b"], blocked=[True, True, False, None]
    )
    assert UrlModel.fit(single_class_df) == UrlModel("1.0D")
    assert UrlModel.fit(single_class_df.limit(0)) == UrlModel("0.0D")
    assert classify_urls(single_class_df.limit(0), UrlModel("0.0D")).collect() == []

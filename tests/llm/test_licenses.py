"""Test license scanning. All text surrounding the notices is synthetic."""

from contextlib import suppress
from pathlib import Path

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distance,
    replace_random_words,
    random_words,
    collect_sorted_tuples,
)
from wardline.llm import corpus
from wardline.llm.license_templates import TEMPLATES, Template
from wardline.llm.licenses import license_spans, scan_licenses

NOTICE = random_words(1, 50)
RESULT_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
)


def test_detects_base_phrases_and_license_names(spark):
    cases = {
        "CC-BY cc by; ALL rights\nreserved": (
            7,
            3,
            0,
            4,
            "cc-by,reserved",
            "cc-by,reserved",
            1.0,
        ),
        "x GNU Lesser General Public License": (6, 1, 3, 3, "gpl", "gpl,lgpl", 1.0),
        "under the MIT License.": (4, 0, None, None, "", "mit", 1.0),
        "ccby écc by general public licenſe all rights": (
            8,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        "": (0, 0, None, None, "", "", 0.0),
        None: (0, 0, None, None, "", "", 0.0),
    }
    actual = collect_sorted_tuples(
        scan_licenses(make_documents_df(spark, cases)), "doc_id", *RESULT_COLUMNS
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_every_template_matches_its_own_text(spark):
    spans_df = license_spans(
        make_documents_df(spark, [f"a b {template.text} c" for template in TEMPLATES])
    )
    actual = collect_sorted_tuples(
        spans_df, "doc_id", "label", "first_word", "span_words", "score"
    )
    for doc_id, template in enumerate(TEMPLATES):
        assert (doc_id, template.label, 2, len(template.words()), 1.0) in actual


def test_merges_neighbouring_diagonals_and_scores_spans_by_edit_distance(spark):
    matches = [
        [
            *NOTICE[:12],
            "acme",
            "inc",
            *NOTICE[12:25],
            *NOTICE[28:38],
            "also",
            *NOTICE[38:],
        ],
        [
            word if pos % 5 != 3 or pos > 45 else "other"
            for pos, word in enumerate(NOTICE)
        ],
        NOTICE[:40],
    ]
    non_matches = [
        NOTICE[:39],
        NOTICE[25:] + NOTICE[:25],
        replace_random_words(NOTICE, 1, 11),
    ]
    texts = [
        " ".join([*random_words(2, 7), *words, *random_words(3, 7)])
        for words in (*matches, *non_matches)
    ]
    spans_df = license_spans(
        make_documents_df(spark, texts), [Template("own", " ".join(NOTICE), 80)]
    )
    assert collect_sorted_tuples(
        spans_df, "doc_id", "first_word", "span_words", "score"
    ) == [
        (doc_id, 7, len(words), pytest.approx(1 - edit_distance(words, NOTICE) / 50))
        for doc_id, words in enumerate(matches)
    ]


def test_edit_near_span_boundary_counts_as_one_edit(spark):
    notice = next(
        template for template in TEMPLATES if template.label == "zlib"
    ).words()

    def replace_words_at(*positions):
        return [
            "other" if pos in positions else word for pos, word in enumerate(notice)
        ]

    # The edits to the notice are synthetic.
    variants = [
        *(replace_words_at(pos) for pos in (0, 1, 2, 25, 26, 27)),
        replace_words_at(2, 25),
        [*notice[:2], "other", *notice[2:26], "other", *notice[26:]],
        [*notice[:2], *notice[3:25], *notice[26:]],
    ]
    cases = [
        (words, padding) for words in variants for padding in ([], random_words(2, 7))
    ]
    texts = [" ".join([*padding, *words, *padding]) for words, padding in cases]
    below_threshold = " ".join(replace_words_at(0, 1, 2, 25, 26, 27))
    scanned_df = scan_licenses(make_documents_df(spark, [*texts, below_threshold]))
    assert collect_sorted_tuples(
        scanned_df.where("labels != ''"), "doc_id", "labels", "score"
    ) == [
        (doc_id, "zlib", pytest.approx(1 - edit_distance(words, notice) / 28))
        for doc_id, (words, _) in enumerate(cases)
    ]


def test_compares_words_in_long_gap_between_hits(spark):
    words = [
        "other" if pos in range(10, 38, 3) else word for pos, word in enumerate(NOTICE)
    ]
    templates = [Template("own", " ".join(NOTICE), 80)]
    spans_df = license_spans(make_documents_df(spark, [" ".join(words)]), templates)
    assert collect_sorted_tuples(spans_df, "first_word", "span_words", "score") == [
        (0, 50, pytest.approx(0.8))
    ]


def test_scans_edge_case_rows_independently(spark):
    long_text = " ".join([*random_words(1, 100_000), *["cc by"] * 3000])
    rows = [
        *[(20, "cc by")] * 2,
        (20, "none"),
        (None, "a cc by"),
        (21, long_text),
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    assert scanned_df.count() == len(rows)
    assert collect_sorted_tuples(
        scanned_df.where("labels != ''"), "doc_id", "n_base", "last_word"
    ) == [
        *[(20, 1, 0)] * 2,
        (21, 3000, 105_998),
        (None, 1, 1),
    ]


def test_texts_without_a_match_are_not_shuffled(
    spark_without_broadcasts, tmp_path, monkeypatch
):
    spark = spark_without_broadcasts
    docs_path = str(tmp_path / "documents")
    texts = [
        "cc by",
        *(" ".join(random_words(seed, 2000, vocabulary=10**9)) for seed in range(100)),
    ]
    make_documents_df(spark, texts).write.parquet(docs_path)
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    monkeypatch.setattr(corpus, "_STEP_SETTINGS", {})
    existing_files = list_shuffle_files()
    scanned_df = scan_licenses(spark.read.parquet(docs_path))
    shuffle_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    assert shuffle_bytes < sum(map(len, texts)) / 20
    assert collect_sorted_tuples(
        scanned_df.where("labels != ''"), "doc_id", "labels"
    ) == [(0, "cc-by")]


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates with words"):
        scan_licenses(make_documents_df(spark, []), [Template("blank", "--")])

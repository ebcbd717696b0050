"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

# Common edge cases: null and empty text, all kinds of whitespace, and unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two words   and \x1c\x85 more  　\n\n",
    "ΣΊΣΥΦΟΣ İstanbul Kelvin é ́x 𝒜𝒷 😀😀 漢字かな \x00 ﻿",
    "it's <|endoftext|>I'LL<|startoftext|> 12,345.6 </w> a</w>",
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "id",
    "result",
    "verdict",
    "words",
    "line",
    "spans",
    "a.b c",
)


def random_words(seed, length, vocabulary=5000):
    """Return a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def replace_random_words(words, seed, n_replacements):
    """Return a copy of `words` with random positions replaced by out-of-vocabulary words."""
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = "x" + "".join(rng.choices("pqrstuvxyz", k=5))
    return words


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame of (doc_id, text) pairs or texts numbered from 0, plus clashing columns."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(pairs), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def split_on_whitespace(text):
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as sorted tuples, with nulls last."""
    return in_order(map(tuple, df.select(*columns).collect()))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_preserves_extra_columns(rows):
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]

"""Test dynamic-programming BPE against the `tokenizers` library. All texts are synthetic."""

import json
import tracemalloc
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    make_documents_df,
    random_words,
    collect_sorted_tuples,
)
from wardline.llm import bpe
from wardline.llm.bpe import BpeTokenizer, PrefixEncoder, decode_ids, encode_texts
from wardline.llm.library_encoder import library_encoder
from wardline.llm.pieces import PieceEncoder, read_tokenizer, tokenizer_path
from wardline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

FRAGMENTS = [*" \n\t.,'#s1é́ 　\x85\x1c", "the", "'ll", "<|endoftext|>", "</w>", "Σ"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)


@cache
def tokenizers(name):
    definition = read_tokenizer(tokenizer_path(name))
    return definition, BpeTokenizer(definition), Tokenizer.from_str(definition)


def encode_with_library(reference, texts):
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_cache(definition, texts):
    ids, offsets = library_encoder(definition).encode([text.encode() for text in texts])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def measure_memory(action):
    """Run `action` and return its retained and peak Python and NumPy memory usage."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def reference_bpe_merge(word, merges):
    parts = list(word)
    while applicable := [pair for pair in merges if pair in pairwise(parts)]:
        pos = list(pairwise(parts)).index(applicable[0])
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@settings(deadline=None, database=None, max_examples=300)
@given(st.data())
def test_prefix_encoder_matches_reference_bpe_for_any_merge_table(data):
    tokens, merges = ["a", "b"], []
    for _ in range(data.draw(st.integers(0, 12))):
        pair = data.draw(st.tuples(st.sampled_from(tokens), st.sampled_from(tokens)))
        if "".join(pair) not in tokens:
            tokens, merges = [*tokens, "".join(pair)], [*merges, pair]
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    word = "".join(data.draw(st.lists(st.sampled_from(tokens), min_size=1, max_size=8)))
    assert [
        tokens[token_id] for token_id in encoder.encode(word)
    ] == reference_bpe_merge(word, merges)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS)
def test_encode_and_decode_match_library(name, texts):
    definition, tokenizer, reference = tokenizers(name)
    expected = encode_with_library(reference, texts)
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == expected == encode_with_cache(definition, texts)
    assert tokenizer.decode(encoded).to_pylist() == reference.decode_batch(
        expected, False
    )


def test_texts_are_not_split_when_normalizer_spans_spaces():
    config = json.loads(tokenizers(BYTE_TOKENIZER)[0])
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    definition = json.dumps(config)
    texts = ["a b, a b", ""]
    assert encode_with_cache(definition, texts) == encode_with_library(
        Tokenizer.from_str(definition), texts
    )


def test_cache_eviction_does_not_change_output(monkeypatch):
    definition, _, reference = tokenizers(WORD_TOKENIZER)
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 50)
    tokenizer = BpeTokenizer(definition)
    for text in (
        " ".join(random_words(seed, 100, vocabulary=300)) for seed in range(10)
    ):
        assert tokenizer.encode([text.encode()]).to_pylist() == encode_with_library(
            reference, [text]
        )


def test_cached_pieces_use_little_memory_and_are_not_reencoded():
    batch_sizes = []

    def encode_pieces(pieces):
        batch_sizes.append(len(pieces))
        return [int(piece).to_bytes(4, "little") for piece in pieces]

    encoder = PieceEncoder(encode_pieces, cut=True, capacity=10**6)
    numbers = list(range(30_000))
    texts = [
        "".join(f" {n}" for n in numbers[start : start + 100]).encode()
        for start in numbers[::100]
    ]
    encoder.encode(texts[:1])
    arrow_baseline = pa.total_allocated_bytes()
    retained_bytes, _ = measure_memory(
        lambda: [encoder.encode([text]) for text in texts]
    )
    assert retained_bytes + pa.total_allocated_bytes() - arrow_baseline < 50 * len(
        numbers
    )
    assert encoder.encode(texts)[0].tolist() == numbers
    assert sum(batch_sizes) == len(numbers)


def test_peak_memory_does_not_grow_with_batch_size():
    definition, _, reference = tokenizers(WORD_TOKENIZER)
    texts = [
        None,
        *(" ".join(random_words(seed, 2000, vocabulary=50)) for seed in range(9)),
    ]
    bpe._encode_batch(definition, True, pa.array(texts))
    small_batch = pa.array(texts * 10)
    large_batch = pa.array(texts * 50)
    _, small_peak = measure_memory(
        lambda: bpe._encode_batch(definition, True, small_batch)
    )
    _, large_peak = measure_memory(
        lambda: bpe._encode_batch(definition, True, large_batch)
    )
    assert large_peak < 1.5 * small_peak
    encoded = bpe._encode_batch(definition, True, large_batch)
    assert (
        encoded.field("token_ids").to_pylist()
        == encode_with_library(reference, texts) * 50
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encodes_edge_case_rows_and_very_long_texts(spark, name):
    long_texts = [
        "".join(random_words(1, 20_000)),
        "a" * 30_001,
        " ".join(random_words(2, 100_000)),
    ]
    docs = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *long_texts, (None, "no id"), (1, "twin"), (1, "twin")],
    )
    rows = encode_texts(docs, tokenizer_path(name), with_decoded=True).collect()
    reference = tokenizers(name)[2]
    expected = encode_with_library(reference, [row.text for row in rows])
    assert len(rows) == len(EDGE_CASE_TEXTS) + 6
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == reference.decode_batch(expected, False)
    assert_preserves_extra_columns(rows)


def test_decoding_skips_null_and_invalid_ids(spark):
    reference = tokenizers(BYTE_TOKENIZER)[2]
    (ids,) = encode_with_library(reference, ["hello 😀"])
    id_lists = [None, [], [None, -5, *ids, 10**6], ids[:-1]]
    ids_df = spark.createDataFrame(pa.table({"n": range(4), "token_ids": id_lists}))
    decoded = collect_sorted_tuples(
        decode_ids(ids_df, tokenizer_path(BYTE_TOKENIZER)), "n", "decoded"
    )
    assert decoded == [
        (0, ""),
        (1, ""),
        (2, "hello 😀"),
        (3, reference.decode(ids[:-1])),
    ]


def test_handles_empty_input(spark):
    assert (
        encode_texts(
            make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(tokenizers(BYTE_TOKENIZER)[0])
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        encode_texts(make_documents_df(spark, []), tmp_path / "dropout.json")

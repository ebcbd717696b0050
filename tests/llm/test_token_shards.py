"""Lossless round-trip tests for grammar compression and token shards. All texts are synthetic."""

import io
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_order,
    random_words,
    collect_sorted_tuples,
)
from wardline.llm.grammar import Grammar, read_packed, write_packed
from wardline.llm.pieces import tokenizer_path
from wardline.llm.queries import BYTE_TOKENIZER
from wardline.llm.token_shards import Shard, read_token_shards, write_token_shards

PHRASES = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5), st.integers(1, 20)
)


def round_trip(write, read):
    stream = io.BytesIO()
    write(stream)
    return read(io.BytesIO(stream.getvalue())), stream.tell()


@settings(deadline=None, database=None)
@given(
    st.lists(PHRASES, max_size=8),
    st.integers(0, 200),
    st.integers(0, 200),
    st.integers(2, 4),
)
def test_grammar_round_trips_full_sequence_and_any_slice(
    phrases, start, stop, min_uses
):
    token_ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar, _ = round_trip(
        Grammar.of(np.array(token_ids, np.uint32), min_uses).write, Grammar.read
    )
    assert grammar.expand().tolist() == token_ids
    assert grammar.expand(start, stop).tolist() == token_ids[start:stop]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)) | st.lists(st.integers(0, 2**17)))
def test_packed_integers_round_trip(values):
    unpacked, _ = round_trip(
        lambda stream: write_packed(stream, np.array(values, np.int64)), read_packed
    )
    assert unpacked.tolist() == values


def test_more_frequent_overlapping_pair_is_replaced_first():
    grammar = Grammar.of(np.array([1, 2, 3] * 4 + [4, 2, 3]))
    assert (grammar.left[0], grammar.right[0], grammar.lengths.tolist()) == (
        2,
        3,
        [2, 3],
    )


def test_compresses_repeats_until_no_frequent_pairs_remain():
    passage = np.random.default_rng(1).integers(50_000, size=2000)
    grammar, compressed_size = round_trip(
        Grammar.of(np.tile(passage, 64)).write, Grammar.read
    )
    assert compressed_size < 2 * 64 * len(passage) / 15
    assert max(Counter(pairwise(grammar.sequence.tolist())).values()) < 4


def test_corrupted_shard_raises_error():
    shard_bytes = Shard.of([(1, np.arange(100))]).to_bytes()
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(shard_bytes[:-1] + b"?")


def test_shards_round_trip_in_order_and_support_lookup_by_id(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (1000 - seed, " ".join(random_words(seed, 60, vocabulary=30)))
            for seed in range(60)
        ),
        *[(500, "a flood of equal rows")] * 40,
        *(
            (None, "no id"),
            (-(2**62), "least"),
            (3, "equal id"),
            (77, " ".join(random_words(1, 50_000))),
        ),
    ]
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    shard_dir = f"{tmp_path}/token shards"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    manifest_df = write_token_shards(
        make_documents_df(session, rows),
        shard_dir,
        tokenizer_file,
        2,
        shard_tokens=1000,
    )
    assert (
        1 < len(set(collect_sorted_tuples(manifest_df, "file"))) < manifest_df.count()
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows
    ]
    loaded_rows = collect_sorted_tuples(
        read_token_shards(spark, shard_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, token_buffers = zip(*loaded_rows)
    decoded = [np.frombuffer(buffer, "<u4").tolist() for buffer in token_buffers]
    assert in_order(zip(doc_ids, decoded)) == in_order(expected)
    assert list(doc_ids) == [doc_id for doc_id, _ in in_order(expected)]
    assert list(starts) == [0, *accumulate(lengths)][:-1]

    subset_df = read_token_shards(spark, shard_dir, doc_ids=[3, 990, 12345])
    expected_subset = [row for row in loaded_rows if row[2] in (3, 990)]
    assert (
        collect_sorted_tuples(subset_df, "start", "n_tokens", "doc_id", "ids")
        == expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, rows), shard_dir, tokenizer_file, 2)


def test_handles_empty_input(spark, tmp_path):
    write_token_shards(
        make_documents_df(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []

"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). Each prefix of a word therefore has a unique
last token: the suffix that is compatible with the last token of the preceding text. An
Aho-Corasick automaton finds the candidate suffixes, and backtracking from the end recovers the ids.

Normalization and pre-tokenization are delegated to the components configured in the tokenizer
file. This module implements merging and decoding.
"""

import json
import re
import struct
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardline.llm.corpus import unpack_documents
from wardline.llm.pieces import PieceEncoder, read_tokenizer, respects_word_boundaries
from wardline.llm.tasks import make_arrow_udf, text_slices, utf8_texts

# Code point offset that marks a word's last character by shifting it out of the byte alphabet.
_WORD_END_SHIFT = 0x400
_PAIR_CACHE_SIZE = 2**17
_CACHED_PIECES = 340_000
# Encoding and decoding use about 40x the text size in memory, so batches are processed in slices.
_SLICE_BYTES = 512 * 1024


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Add `token_ids`, matching the output of `tokenizers` without added special tokens.

    The file must define a byte-level BPE, with or without an end-of-word suffix. Texts are encoded
    in linear time without truncation; null or empty text produces no ids. Special tokens that
    appear literally in the text map to their ids. `with_decoded` also adds `decoded`, as in
    `decode_ids`. Rows are encoded independently, so null or duplicate document ids have no effect.
    Other columns pass through unless overwritten by a result column. Empty input returns no rows.
    """
    definition = _load_validated_definition(tokenizer_file)
    fields = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_encode_batch, definition, with_decoded),
        ", ".join(map(" ".join, fields.items())),
    )
    encoded_df = docs.select(
        F.struct("*").alias("row"), encode_udf("text").alias("result")
    )
    return unpack_documents(encoded_df, **{name: f"result.{name}" for name in fields})


def decode_ids(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, preserving special tokens.

    If the tokenizer file has no decoder, tokens are joined with spaces. Null lists are treated as
    empty, and null or unknown ids are skipped.
    """
    definition = _load_validated_definition(tokenizer_file)
    decode_udf = make_arrow_udf(
        rows.sparkSession, partial(_decode_batch, definition), "string"
    )
    decoded_df = rows.select(
        F.struct("*").alias("row"), decode_udf("token_ids").alias("result")
    )
    return unpack_documents(decoded_df, decoded="result")


class PrefixEncoder:
    """Encodes individual byte-alphabet words using a vocabulary and its ranked merges."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_suffix: str = "",
    ) -> None:
        self._marks_ends = bool(end_suffix)
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._ranks = [-1] * (max(vocabulary.values()) + 1)
        self._parts: dict[int, tuple[int, int]] = {}

        token_texts = {}
        for text, token in vocabulary.items():
            if len(text) == 1:
                token_texts[token] = text
            elif text[1:] == end_suffix:
                token_texts[token] = _mark_word_end(text[0])
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges: if the parts are never adjacent, the token is never emitted.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._merge_ranks[left, right] = self._ranks[token] = rank
                self._parts[token] = left, right

        self._suffixes = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()
        self._lengths = {
            token: len(token_text) for token, token_text in token_texts.items()
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        if self._marks_ends:
            word = _mark_word_end(word)
        is_compatible = self._compatible
        last_tokens = []
        position = -1
        for end, (token, length) in self._suffixes.iter(word):
            if end > position and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                position = end
        ids = []
        while position >= 0:
            ids.append(last_tokens[position])
            position -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the pair's concatenated text as these same two tokens.

        Undoes the merges that built the tokens in reverse rank order. At each step, the two parts
        at the boundary must not have a merge that takes priority over the one just undone.
        """
        ranks, rank_limit = self._ranks, sys.maxsize
        while self._merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._parts[left][1]
            elif ranks[right] >= 0:
                # Equal-rank merges apply left to right, so the boundary merge has priority on ties.
                rank_limit = ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class BpeTokenizer:
    """Batch encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        self._words = PrefixEncoder(
            model["vocab"], _parse_merges(model), _get_word_end_suffix(model)
        )
        pipeline = Tokenizer.from_str(
            json.dumps(tokenizer | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split = pipeline.pre_tokenizer.pre_tokenize_str

        self._special = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        can_split = respects_word_boundaries(tokenizer)
        self._pieces = PieceEncoder(self._encode_pieces, can_split, _CACHED_PIECES)

        if tokenizer["decoder"]:
            char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
            token_bytes = {
                token: bytes(map(char_to_byte.get, text))
                for text, token in model["vocab"].items()
            }
        else:
            token_bytes = {
                token: text.encode() for text, token in model["vocab"].items()
            }
        token_bytes |= {token: text.encode() for text, token in self._special.items()}
        # Prefix each token with the separator. Unknown ids map to an extra empty entry at the end.
        self._separator = b"" if tokenizer["decoder"] else b" "
        self._texts = pa.array(
            [
                self._separator + token_bytes[i] if i in token_bytes else b""
                for i in range(max(token_bytes) + 2)
            ]
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        ids, offsets = self._pieces.encode(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        id_lists = id_lists.fill_null([])
        ids = id_lists.values.fill_null(-1).to_numpy().copy()
        unknown_id = len(self._texts) - 1
        ids[(ids < 0) | (ids > unknown_id)] = unknown_id
        tokens = pa.ListArray.from_arrays(id_lists.offsets, self._texts.take(ids))
        texts = pc.binary_join(tokens, b"").to_pylist()
        prefix_len = len(self._separator)
        return pa.array(
            [text[prefix_len:].decode(errors="replace") for text in texts], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            ids = []
            for part in self._around_special(piece):
                if part in self._special:
                    ids.append(self._special[part])
                elif part:
                    for word, _ in self._split(self._normalize(part)):
                        ids += self._words.encode(word)
            yield struct.pack(f"<{len(ids)}I", *ids)


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table, remapping non-visible bytes to U+0100 and above."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _load_validated_definition(tokenizer_file: str) -> str:
    """Load the tokenizer JSON, raising ValueError if this module cannot reproduce it exactly."""
    definition = read_tokenizer(tokenizer_file)
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if not (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and (tokenizer["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        and not any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and _is_valid_byte_level_bpe(model)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    return definition


def _is_valid_byte_level_bpe(model: dict) -> bool:
    """Check that every byte is a token and every merge builds a new token from existing ones."""
    known_tokens = {
        char + suffix
        for char in byte_alphabet()
        for suffix in ("", _get_word_end_suffix(model))
    }
    for left, right in _parse_merges(model):
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            return False
        known_tokens.add(left + right)
    return known_tokens <= model["vocab"].keys()


def _parse_merges(model: dict) -> list[Sequence[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _get_word_end_suffix(model: dict) -> str:
    return model.get("end_of_word_suffix") or ""


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


@lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> BpeTokenizer:
    """Return a cached tokenizer, so that all tasks on a worker share its word cache."""
    return BpeTokenizer(definition)


def _encode_batch(definition: str, with_decoded: bool, texts: pa.Array) -> pa.Array:
    encode = partial(_encode_slice, _get_cached_tokenizer(definition), with_decoded)
    encoded = pa.concat_arrays(list(map(encode, text_slices(texts, _SLICE_BYTES))))
    # Arrow otherwise retains freed pages, which adds to the memory use of the worker's later tasks.
    pa.default_memory_pool().release_unused()
    return encoded


def _encode_slice(
    tokenizer: BpeTokenizer, with_decoded: bool, texts: pa.Array
) -> pa.Array:
    results = {"token_ids": tokenizer.encode(utf8_texts(texts))}
    if with_decoded:
        results["decoded"] = tokenizer.decode(results["token_ids"])
    return pa.StructArray.from_arrays(list(results.values()), list(results))


def _decode_batch(definition: str, id_lists: pa.Array) -> pa.Array:
    return _get_cached_tokenizer(definition).decode(id_lists)

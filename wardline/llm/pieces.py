"""Cached tokenization that encodes each distinct word once.

If no token can span a word and the following space or punctuation, text can be split there into
pieces that are encoded independently. Most pieces repeat, so their token ids come from a cache.
"""

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_PIECE_BYTES = 48
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_CACHE_CHUNKS = 256
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PUNCTUATION = "!\"#$%&'()*,.:;?"

# Normalizers and pre-tokenizers that never look across a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read the tokenizer JSON. It is serialized with tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def respects_word_boundaries(config: dict[str, Any]) -> bool:
    """Check whether splitting text at word boundaries is known to leave its token ids unchanged."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added = config["added_tokens"]
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and any(first_step | splitter == first_step for splitter in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            c.isspace() or c in _PUNCTUATION
            for token in added
            for c in token["content"]
        )
    )


class PieceEncoder:
    """Encodes batches of texts using `encode_pieces`, with a cache of about `capacity` pieces.

    `encode_pieces` returns each piece's token ids as `ID_TYPE` bytes. If `cut` is false, each text
    is a single piece. The cache lives as long as the worker, including later job stages, so it is
    stored as an Arrow table: roughly 45 bytes per piece and no Python objects.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Iterable[bytes]],
        cut: bool,
        capacity: int,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._cut = cut
        self._capacity = capacity
        self._cache = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat token id array and the `len(texts) + 1` offsets delimiting the texts."""
        pieces, piece_offsets = self._pieces(texts)
        dict_array = pieces.dictionary_encode()
        _, offsets, ids = (
            self._look_up(dict_array.dictionary).take(dict_array.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[piece_offsets] // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, count=token_offsets[-1]), token_offsets

    def _pieces(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cut:
            is_boundary[_find_word_boundaries(np.frombuffer(content, np.uint8))] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return pieces, np.searchsorted(offsets, text_offsets)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct pieces, encoding any cache misses."""
        indices = pc.index_in(self._cache["piece"], pieces)
        cached_ids = self._cache["ids"].filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        uncached = pieces.take(misses)
        texts = [
            piece.decode(errors="replace")
            for piece in uncached.to_numpy(zero_copy_only=False)
        ]
        new_ids = pa.array(list(self._encode_pieces(texts)), pa.large_binary())
        self._remember(pa.table([uncached, new_ids], schema=_CACHE_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.append(hits, misses).argsort()
        )

    def _remember(self, entries: pa.Table) -> None:
        is_cacheable = pc.less_equal(
            pc.binary_length(entries["piece"]), _MAX_CACHED_PIECE_BYTES
        )
        entries = entries.filter(is_cacheable)
        if len(self._cache) + len(entries) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._cache = self._cache.slice(0, len(self._cache) * 3 // 4)
        self._cache = pa.concat_tables([self._cache, entries])
        if self._cache["piece"].num_chunks > _CACHE_CHUNKS:
            self._cache = self._cache.combine_chunks()


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Find spaces or newlines after known non-whitespace, and punctuation after ASCII letters."""
    positions = np.flatnonzero((content[1:] < ord("@")) & (content[:-1] > ord(" "))) + 1
    curr, prev, prev2 = (content.take(positions - lag) for lag in range(3))
    maybe_after_space = (prev >= 0x80) & _isin_bytes(prev2, _WIDE_SPACE_BYTES)
    at_space = _isin_bytes(curr, b" \n") & ~maybe_after_space
    at_punct = _isin_bytes(curr, _PUNCTUATION.encode()) & _isin_bytes(
        prev, ascii_letters.encode()
    )
    return positions[at_space | at_punct]


def _isin_bytes(values: np.ndarray, choices: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(choices)).take(values)

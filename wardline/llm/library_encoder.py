"""Encoding with the `tokenizers` library, cached so each distinct word is encoded only once."""

import json
import os
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardline.llm.pieces import ID_TYPE, PieceEncoder, respects_word_boundaries

_WORDS_PER_CALL = 256
_CACHED_PIECES = 650_000


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> PieceEncoder:
    """Build an encoder from tokenizer JSON. Tasks on a worker share the encoder and its cache."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_split = respects_word_boundaries(config)
    if not (can_split and _is_lossless_byte_level(config)):
        return PieceEncoder(
            partial(_encode_individually, tokenizer), can_split, _CACHED_PIECES
        )

    sizes = {token_id: len(text) for text, token_id in config["model"]["vocab"].items()}
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )
    return PieceEncoder(
        partial(_encode_concatenated, tokenizer, token_bytes), can_split, _CACHED_PIECES
    )


def _is_lossless_byte_level(config: dict) -> bool:
    """Check whether tokens reproduce the input bytes exactly, with one character per byte."""
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _encode_individually(tokenizer: Tokenizer, pieces: list[str]) -> list[bytes]:
    return [_encode_text(tokenizer, piece).tobytes() for piece in pieces]


def _encode_concatenated(
    tokenizer: Tokenizer, token_bytes: np.ndarray, pieces: list[str]
) -> list[bytes]:
    """Encode concatenated words to amortize call overhead, then split the ids by byte offset."""
    words = [piece for piece in pieces if piece[0] in " \n" and not piece[-1].isspace()]
    ids_by_word = {}
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        ids = _encode_text(tokenizer, "".join(batch))
        word_offsets = np.cumsum([0, *map(len, map(str.encode, batch))])
        token_offsets = np.cumsum(token_bytes[ids]).searchsorted(
            word_offsets, side="right"
        )
        id_buffer, ranges = ids.tobytes(), pairwise(
            (token_offsets * ID_TYPE.itemsize).tolist()
        )
        ids_by_word.update(
            zip(batch, [id_buffer[start:stop] for start, stop in ranges])
        )
    return [
        ids_by_word.get(piece) or _encode_text(tokenizer, piece).tobytes()
        for piece in pieces
    ]

"""Column expressions for tokenizing text and hashing words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def extract_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text returns an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(f"{WORD_CHARACTER}+"), 0)


def word_string(words: Column | str) -> Column:
    """Encode each word as one character, so `levenshtein` computes word-level edit distance.

    Each character is a 20-bit hash, so collisions hide about one substitution in a million.
    """
    return code_string(word_codes(words))


def word_codes(words: Column | str) -> Column:
    """Return the 20-bit hash of each word."""
    return F.transform(
        words, lambda word: F.xxhash64(word).bitwiseAND(2**20 - 1).cast("int")
    )


def code_string(codes: Column | str) -> Column:
    """Build a `word_string` from precomputed `word_codes`."""
    code_points = F.transform(codes, lambda code: F.lpad(F.hex(code + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")

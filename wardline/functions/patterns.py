"""Regex matching with a fast prefilter and protection against catastrophic backtracking (ReDoS).

Neither optimization changes match results, and both apply only to patterns that are a plain
sequence of simple tokens. All other patterns are evaluated as written.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby, takewhile
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

IGNORE_CASE = "(?i)"

_WILDCARD = ".*"
_WORD_BOUNDARY = r"\b"
_REGEX_TOKEN = re.compile(
    r"""
    (?: (?P<literal> (?![\\.^$*+?{}\[\]()|])[ -~] | \\(?!\w)[ -~] )  # an ASCII character
      | \\[bBdDsSwW] | [.^$]                                         # a shorthand or an anchor
      | \[ \^?+ [^\[\]\\]+ \]                                        # a simple class
      | \( (?!\?) [^()\[\\]* \)                                      # a simple group
    )
    (?P<repeat> (?: [*+?] | \{\d+,?\d*\} ) [?+]? )?
    """,
    re.VERBOSE,
)
_LOOKAHEAD_CHARACTERS = 3


def contains_match(
    text: Column, patterns: Sequence[str], ignore_case: bool = False
) -> Column:
    """Check whether any pattern matches anywhere in `text`; null if `text` is null."""
    flag = IGNORE_CASE if ignore_case else ""
    simple_patterns = [pattern for pattern in patterns if _parts(pattern)]
    conditions = [
        text.rlike(flag + pattern)
        for pattern in patterns
        if pattern not in simple_patterns
    ]
    if simple_patterns:
        is_match = text.rlike(flag + _build_prefilter_regex(simple_patterns))
        if any(len(_pieces(pattern)) > 1 for pattern in simple_patterns):
            is_match &= text.rlike(
                flag + _build_non_backtracking_regex(simple_patterns)
            )
        conditions.insert(0, is_match)
    return reduce(or_, conditions) if conditions else F.lit(False)


def _build_prefilter_regex(patterns: Sequence[str]) -> str:
    """Build a regex that matches the first `.*`-delimited segment of any pattern.

    A lookahead on the literal prefixes lets the regex engine skip most positions instead of
    trying every pattern at each one.
    """
    first_segments = [_pieces(pattern)[0] for pattern in patterns]
    alternation = "|".join(map(_join_tokens, first_segments))
    prefixes = sorted(map(_literal_prefix, first_segments), key=len)
    if len(prefixes) == 1 or not prefixes[0]:
        return alternation
    lookaheads = [
        "".join(
            f"[{re.escape(''.join(sorted(set(characters))))}]"
            for characters in zip(*group)
        )
        for _, group in groupby(prefixes, key=len)
    ]
    return f"(?={'|'.join(lookaheads)})(?:{alternation})"


def _build_non_backtracking_regex(patterns: Sequence[str]) -> str:
    """Rewrite `A.*B.*C` with atomic groups to match a line's first A, the next B, then any C.

    The original pattern backtracks over every pair of A and B, so a crafted request of a few
    kilobytes can stall a task for minutes. For literal A and B, the first occurrences suffice.
    """
    alternatives = []
    for pattern in patterns:
        segments = _pieces(pattern)
        leading_tokens = [token for segment in segments[:-1] for token in segment]
        is_literal = all(
            token[0] in (token["literal"], _WORD_BOUNDARY) for token in leading_tokens
        )
        subpatterns = map(_join_tokens, segments) if is_literal else [pattern]
        alternatives.append(
            "".join(f"(?>.*?{subpattern})" for subpattern in subpatterns)
        )
    return f"(?<!.)(?:{'|'.join(alternatives)})"


def _parts(pattern: str) -> list[re.Match]:
    """Tokenize `pattern`, returning an empty list if `_REGEX_TOKEN` doesn't support its syntax."""
    tokens = list(_REGEX_TOKEN.finditer(pattern))
    return tokens if _join_tokens(tokens) == pattern else []


def _pieces(pattern: str) -> list[list[re.Match]]:
    """Split the pattern's tokens into segments at each `.*` wildcard."""
    groups = groupby(_parts(pattern), key=lambda token: token[0] == _WILDCARD)
    return [list(tokens) for is_wildcard, tokens in groups if not is_wildcard] or [[]]


def _literal_prefix(piece: Sequence[re.Match]) -> str:
    """Return a literal prefix shared by all matches of `piece`, capped at the lookahead length."""
    prefix = ""
    consuming_tokens = (token for token in piece if token[0] != _WORD_BOUNDARY)
    for token in takewhile(lambda token: token["literal"], consuming_tokens):
        if token["repeat"] in (None, "+"):
            prefix += token["literal"][-1]
        if token["repeat"]:
            break
    return prefix[:_LOOKAHEAD_CHARACTERS]


def _join_tokens(parts: Sequence[re.Match]) -> str:
    return "".join(token[0] for token in parts)

"""Built-in text quality rules and the text statistics they use.

Most follow the filters published for MassiveText (Rae et al., 2021) and C4 (Raffel et al., 2020).
The rules need no language detection, but assume that words are separated by whitespace.
"""

import re
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import filterfalse

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters typical of markup, tables and spam rather than prose.
_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(mark.encode() for mark in "-*•‣●▪")
_ELLIPSES = (b"...", "…".encode())
# Common English insults and obscenities.
_ABUSIVE_WORDS = frozenset(
    b"""asshole bastard bitch bullshit clown cretin cunt dickhead dimwit disgusting dumbass fuck
    fucker fucking halfwit idiot idiots imbecile jackass jerk loser losers moron morons
    motherfucker nitwit pathetic retard scum scumbag shit slut stupid trash twat wanker whore
    worthless""".split()
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LETTER = re.compile(r"[^\W\d_]")


class Text:
    """A document's UTF-8 bytes, with lazily computed statistics."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    @cached_property
    def words(self) -> list[bytes]:
        """The content split on ASCII whitespace."""
        return self.content.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.content.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        n_whitespace = self.count_of(string.whitespace.encode())
        return len(self.content.decode(errors="replace")) - n_whitespace

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a word trigram that occurs more than once."""
        first_seen: dict[tuple[bytes, ...], int] = {}
        covered: set[int] = set()
        for index, trigram in enumerate(
            zip(self.words, self.words[1:], self.words[2:])
        ):
            first = first_seen.setdefault(trigram, index)
            if first != index:
                covered.update(
                    (first, first + 1, first + 2, index, index + 1, index + 2)
                )
        return len(covered)

    def count_of(self, characters: bytes) -> int:
        """Count the occurrences of any of the given ASCII characters."""
        return len(self.content) - len(self.content.translate(None, characters))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def _has_few_letters(text: Text) -> bool:
    candidates = (
        word.decode(errors="replace") for word in filterfalse(bytes.isalpha, text.words)
    )
    return sum(not _LETTER.search(word) for word in candidates) > 0.2 * text.n_words


def _has_dominant_word(text: Text) -> bool:
    return max(Counter(text.words).values(), default=0) > 0.3 * text.n_words


def _is_bullet_list(text: Text) -> bool:
    return sum(line.lstrip().startswith(_BULLETS) for line in text.lines) > 0.9 * len(
        text.lines
    )


def _has_many_truncated_lines(text: Text) -> bool:
    n_truncated = sum(line.rstrip().endswith(_ELLIPSES) for line in text.lines)
    return n_truncated > max(1, 0.3 * len(text.lines))


def _is_mostly_uppercase(text: Text) -> bool:
    return text.count_of(string.ascii_uppercase.encode()) > 0.5 * text.word_chars


def _is_abusive(text: Text) -> bool:
    """Check for two or more distinct abusive terms that total at least 0.5% of the words.

    The thresholds avoid false positives, such as an article about trash collection.
    """
    words = text.content.lower().translate(_PUNCTUATION_TO_SPACE).split()
    insults = _ABUSIVE_WORDS.intersection(words)
    return len(insults) > 1 and sum(map(words.count, insults)) >= 0.005 * len(words)


RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words,
    ),
    Rule("repeated_lines", lambda text: text.n_dup_lines > 0.5 * len(text.lines)),
    Rule("dominant_word", _has_dominant_word),
    Rule("many_symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    Rule("few_letters", _has_few_letters),
    Rule(
        "odd_word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 10 * text.n_words,
    ),
    Rule("bullet_list", _is_bullet_list),
    Rule("teaser_list", _has_many_truncated_lines),
    Rule("shouting", _is_mostly_uppercase),
    Rule("placeholder", lambda text: b"lorem ipsum" in text.content.lower()),
    Rule("abusive", _is_abusive),
)

"""Column expressions for cleaning, decoding and splitting strings."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on
# long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return F.regexp_replace(text, _build_trim_regex(inside="(?s:.)"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def percent_decode(text: Column) -> Column:
    """Decode the escapes %01 to %7F once, leaving other escapes, bare % and + unchanged."""
    escaped = F.regexp_replace(text, "%(?!(?!00)[0-7][0-9A-Fa-f])", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def split_at_commas(line: Column) -> Column:
    """Split `line` into trimmed fields on every comma, ignoring quoting.

    Trimming the whole line in one pass is much cheaper than trimming each field.
    """
    return F.split(F.regexp_replace(line, _build_trim_regex(inside="[^,]"), ""), ",")


def split_csv(line: Column) -> Column:
    """Parse an RFC 4180 line into trimmed values, returning null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    values = F.transform(fields, lambda field: strip(_unquote(field)))
    well_formed = line.rlike(rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    return F.when(~line.contains('"'), split_at_commas(line)).when(well_formed, values)


def map_values(
    text: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up `text` in a small constant mapping, falling back to `default`."""
    cases = [F.when(text == key, value) for key, value in mapping.items()]
    return F.coalesce(*cases, F.lit(default))


def _build_trim_regex(inside: str) -> str:
    """Build a linear-time regex for whitespace runs not enclosed by two `inside` characters."""
    leading = f"(?<!{inside}{_SPACE}){_SPACE}*+"
    trailing = f"(?<!{_SPACE}{_SPACE}){_SPACE}*+(?!{inside})"
    return f"{_SPACE}(?:{leading}|{trailing})"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)

"""Extract token features from logs for the classifiers. Handles nulls and unseen text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.logs import byte_count


def path_tokens() -> Column:
    """Tokenize the full lowercased request path into words, percent escapes and symbols."""
    path = F.lower(F.coalesce("request_path", F.lit("")))
    return F.regexp_extract_all(
        path, F.lit(r"[a-z]+|%[0-9a-f]{2}|\.\.|--|[^a-z0-9]"), 0
    )


def agent_tokens() -> Column:
    """Tokenize the full user agent into words, uppercased to avoid collisions with path tokens."""
    return F.split(F.upper(F.coalesce("user_agent", F.lit(""))), "[^A-Z]+")


def value_token(*fields: str) -> Column:
    """Combine the names and values of `fields` into a single token (a feature cross)."""
    values = [F.coalesce(field, F.lit("(none)")) for field in fields]
    return F.concat_ws("|", F.lit("+".join(fields)), *values)


def size_bucket() -> Column:
    """Return the row's size bucket, floor(log2(bytes)), as a string."""
    return F.floor(F.log2(byte_count())).cast("string")


def request_tokens() -> Column:
    """Return the tokens for a row's path, user agent, protocol and action."""
    return F.concat(
        path_tokens(),
        agent_tokens(),
        F.array(
            value_token("protocol"),
            value_token("action"),
            value_token("protocol", "action"),
        ),
    )

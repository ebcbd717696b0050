"""Reference implementations of the corpus queries in plain DuckDB SQL, not optimized for scale.

Tests compare each query with its reference statement on the columns that the statement returns.
"""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Load the statement in `name.sql`, which runs against the `documents` and `pages` views."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

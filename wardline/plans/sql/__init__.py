"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

These statements define the expected results and are not designed to scale. The tests compare
the Spark queries against them. `{{name}}` in a file includes `name.sql` as a subquery.
`{{name from rows}}` does the same, substituting `rows.sql` for every include of `logs.sql`.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: from (\w+))?\}\}")


def has_plain_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_plain_sql(name: str, logs_source: str = "logs") -> str:
    """Load the statement in `name.sql` and recursively expand its includes."""
    if name == "logs":
        name, logs_source = logs_source, "logs"
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_plain_sql(match[1], match[2] or logs_source)})",
        template,
    )

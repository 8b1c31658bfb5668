"""Load the reference `.sql` files stored alongside the jobs.

Each file defines a job's output in plain DuckDB SQL over the input tables, written for readability
rather than scale. The tests check the Spark jobs against these reference queries.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\$\{([\w/]+)\}")


def load_sql(name: str) -> str:
    """Load a query by its package path, such as `marts/trip_metrics`, and expand its includes."""
    return expand_includes(
        resources.files("hailstone").joinpath(f"{name}.sql").read_text("utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each `${folder/name}` placeholder with that file's SQL as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match[1])})", sql)

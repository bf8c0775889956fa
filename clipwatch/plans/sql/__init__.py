"""DuckDB reference queries for some of the jobs, run against views named after the inputs.

They are written for clarity rather than scale, and serve as executable specifications. Several depend on a
table defined in another file; ``{name}`` is a placeholder for the query in ``name.sql``.
"""

import re
from importlib.resources import files


def duckdb_sql(name: str) -> str:
    """Return a job's SQL, with placeholders recursively expanded into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"({duckdb_sql(match[1])})", template)

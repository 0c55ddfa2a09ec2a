"""DuckDB reference queries for cross-checking job results on a second engine.

Each package stores its queries in a ``sql`` directory, one file per result. A ``{{name}}`` placeholder
expands to the named query as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_duckdb_sql(name: str) -> str:
    """Load the named query and expand its placeholders. The query expects each input table as a view."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is called {name}")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", template
    )

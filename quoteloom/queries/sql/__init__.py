"""Reference implementations of the queries in plain DuckDB SQL.

``<query>.sql`` reads the input tables as views with the same names. It favours readability over
performance, so it serves as a specification and an independent check of the Spark code.
``{{name}}`` is a placeholder for another statement in this directory or in ``parts/``.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def has_statement(query: str) -> bool:
    """Return whether the query has reference SQL; approximate and ML queries have none."""
    return (_FOLDER / f"{query}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL for a query or fragment, expanding placeholders recursively."""
    sql_dir = _FOLDER if has_statement(name) else _FOLDER / "parts"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )

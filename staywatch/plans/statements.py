"""Load the DuckDB SQL equivalents of the named queries, written against the warehouse tables."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared_sql"


def load_query_sql(query: Callable) -> str | None:
    """Load ``<name>.sql`` from the directory of the query's module, or return None if it does not exist.

    Each ``{{fragment}}`` placeholder is replaced with the contents of ``shared_sql/fragment.sql``.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_shared_sql(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_shared_sql(sql: str) -> str:
    """Recursively replace placeholders with their shared SQL fragments."""

    def load_fragment(match: re.Match) -> str:
        return expand_shared_sql(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        ).strip()

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)

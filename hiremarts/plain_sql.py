"""Reference SQL queries for the jobs' output, in DuckDB's dialect.

A job's query is ``sql/<function name>.sql`` in the job's package. It is written for readability rather
than for scale, and the tests check the job against it. ``{{name}}`` inlines another query as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_job_sql(job: Callable) -> str | None:
    """Return the fully expanded query for ``job`` over the source tables, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        sibling_path = path.with_name(f"{placeholder[1]}.sql")
        (subquery_path,) = (
            [sibling_path]
            if sibling_path.exists()
            else Path(__file__).parent.glob(f"*/sql/{sibling_path.name}")
        )
        return f"(\n{_expand_sql_template(subquery_path)}\n)"

    return _PLACEHOLDER.sub(render_subquery, path.read_text(encoding="utf-8").strip())

"""Reference DuckDB SQL for each query, used by the tests to validate the Spark jobs.

The statements are stored in the ``sql`` folder of the query's package. A ``$name`` placeholder
expands to the statement with that name, so shared steps are defined only once.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and trained models have none."""
    return name in _find_sql_files()


def sql_for(name: str) -> str:
    """Render the SQL for a query or shared step, which reads views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    substitutions = {
        placeholder: sql_for(placeholder) for placeholder in template.get_identifiers()
    }
    return template.safe_substitute(substitutions)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

"""DuckDB reference queries for the jobs with their default parameters.

Each query is a `.sql` file next to its job. The queries favour clarity over performance, so tests
can validate the Spark results against them. A `${name}` placeholder includes another query.
Where a job uses the current time, its query uses `defaults.REPORT_DATE`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def sql_files() -> dict[str, Path]:
    """Return the package's SQL file paths, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_sql(name: str) -> str:
    """Render the named query, recursively expanding references to other queries."""
    template = Template(sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: render_sql(ref) for ref in template.get_identifiers()}
    )

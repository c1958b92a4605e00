"""DuckDB reference queries that define each job's expected output independently of Spark.

Each statement is stored in a ``.sql`` file next to its job. A ``$name`` placeholder expands to the
statement with that name, so that logic shared by many jobs, such as pricing, is defined once.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_subqueries(_files()[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{load_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)

"""DuckDB reference queries that specify each job's expected output at the default run time.

They live in the ``sql`` folders next to the jobs and favour clarity over speed. The tests compare
every job's output with its reference query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def spec_files() -> dict[str, Path]:
    """Map each reference query's name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_spec_sql(name: str) -> str:
    """Load the query called ``name``, recursively inlining each ``${other}`` reference as a subquery."""
    template = Template(spec_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_spec_sql(ref)})" for ref in template.get_identifiers()}
    )

"""Reference SQL that defines the expected output of each job.

A ``.sql`` file next to a job's module implements the job of the same name in DuckDB SQL, without
optimising for scale. The tests compare the two results. A ``$name`` placeholder expands to the statement
in ``name.sql`` as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements from the package and ``extra_folders``, expanded and keyed by name."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        )

    return {name: expand(name) for name in sorted(templates)}

"""What the jobs compute, stated a second time in plain SQL for DuckDB, so that tests can compare the two.

The statements lie in each package's `sql/` folder. They favour the obvious over the fast: rows are multiplied
out, money is decimal, and nothing is arranged for scale. A file with the line `-- uses: a, b` may read the
files `a.sql` and `b.sql` as tables.
"""

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    declarations = [
        line.removeprefix(USES_DIRECTIVE)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(USES_DIRECTIVE)
    ]
    used = " ".join(declarations).replace(",", " ").split()
    return list(
        dict.fromkeys(
            [*(deeper for part in used for deeper in _resolve_dependencies(part)), name]
        )
    )


def build_statement(name: str) -> str:
    """One self-contained statement over the raw tables."""
    parts = ",\n".join(
        f"{part} as (\n{_load_sql_files()[part]})"
        for part in _resolve_dependencies(name)
    )
    return f"with {parts}\nselect * from {name}"

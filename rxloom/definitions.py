"""Reference SQL definitions of the jobs, used to validate their results with DuckDB.

Each definition lives in ``sql/<name>.sql`` in the job's package. A directive such as
``-- uses: statuses, therapy_stints`` declares dependencies on other definitions, which are read as
tables. A directive such as ``-- swaps: outlet_rollup for single_parent_rollup`` overrides the first
definition with the second throughout those dependencies.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)
_SWAPS_PATTERN = re.compile(r"^-- swaps: (\w+) for (\w+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build a standalone query for ``name`` over the source tables, with dependencies as CTEs."""
    paths = find_definition_files()
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        paths.update(
            {
                original: paths[override]
                for original, override in _SWAPS_PATTERN.findall(sql)
            }
        )
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        cte_bodies.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

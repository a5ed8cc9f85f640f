"""Load the DuckDB reference implementations stored alongside the queries.

The SQL is written for clarity, not speed. Each statement references source tables by name and
declares its dependencies on other statements in a `-- uses:` comment.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the `.sql` files under this package and `extra_folders`, keyed by name, with dependencies as CTEs."""
    folders = [Path(__file__).parent, *extra_folders]
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *dict.fromkeys(
                cte for dep in direct_deps for cte in resolve_dependencies(dep)
            ),
            name,
        ]

    def build_standalone_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_sql(name) for name in sql_by_name}

"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each file contains one statement over the extract's tables. A `-- uses:` line lists its dependencies.
"""

import re
from importlib.resources import files


def build_statement(name: str) -> str:
    """Build the named SQL statement, prepending its transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__package__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency_list in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependency_list.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return files(__package__).joinpath(f"{name}.sql").is_file()

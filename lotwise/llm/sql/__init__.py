"""DuckDB SQL reference implementations of the corpus queries, used by the tests to verify their results."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Return the contents of `<name>.sql` in this package."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

"""Expected results for the catalog queries."""

from lotwise.queries import sql
from lotwise.queries.catalog import QUERIES
from tests.support import brute_force
from tests.support.comparing import Database

EXACT_QUERIES = [
    name for name in QUERIES if sql.has_statement(name) or hasattr(brute_force, name)
]


def expected_rows(name: str, extract_dir: str) -> list[dict]:
    """Compute a query's expected rows from its SQL, falling back to its brute-force implementation."""
    database = Database(extract_dir)
    return (
        database.stated(name)
        if sql.has_statement(name)
        else getattr(brute_force, name)(database)
    )

"""Fixtures for querying the sample corpus and checking that operators run no Python in their tasks."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import get_query_plan


@pytest.fixture(scope="session")
def corpus(sample_dir):
    """Return a function that runs DuckDB SQL against the sample corpus tables."""
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sample_dir}/{table}.parquet')"
        )
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()


@pytest.fixture
def saved_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table that a test writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans

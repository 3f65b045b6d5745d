"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Covers null, empty and blank text, unusual whitespace, multiple scripts, non-BMP characters and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break and\x1cother\x85spaces",
    "Ärger ΟΔΟΣ İstanbul 東京 です é",
    "🙂 🙂🙂 \x00 \x00\x00 \\ <b>#1</b>",
    "\n\nlines\r\nof\n\ntext\n",
]
# Names that collide with the operators' temporary or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "places",
    "count",
    "node",
    "removed",
    "copies",
    "n_words",
    "kept",
    "place",
    "a.b",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and any extra string columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *[(name, pa.string()) for name in ("text", *extra_columns)],
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]

"""Shared helpers for document tables: tokenization constants, text expressions and row keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName, to_column
from lotwise.primitives.ordered import OrderedGroups

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Symbols that indicate markup or spam rather than prose.
SYMBOLS = "#*$%&|<>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def or_empty(text: ColumnOrName) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(to_column(text).cast("string"), F.lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def match_count(text: ColumnOrName, pattern: str) -> Column:
    """Count the matches of a regular expression in a text; 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(pattern)).cast("long")


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns of the same name."""
    return docs.withColumns({name: struct[name] for name in field_names})


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Convert each row to a unique `key` that sorts like `doc_id`, its `text`, and a `row` struct of other columns.

    If all ids are unique and non-null, they are used as keys. Otherwise row numbers are used: null ids sort
    last, and duplicate ids are ordered by content hash. Either way, every row is treated as a separate document,
    and input columns cannot collide with internal ones.
    """
    other_cols = [
        docs["`" + name.replace("`", "``") + "`"]
        for name in docs.columns
        if name != "text"
    ]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("key"),
        F.col("text").cast("string"),
        F.struct(*other_cols).alias("row"),
    )
    if rows.groupBy("key").count().where("key IS NULL OR count > 1").count() == 0:
        return rows
    sort_keys = [F.isnull("key"), "key", F.xxhash64("text", F.to_json("row"))]
    return (
        OrderedGroups([])
        .numbered(rows, sort_keys, "place")
        .selectExpr("place AS key", "text", "row")
    )


def join_by_key(rows: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join the output of `to_keyed_rows` with `results`, which must have at most one row per `key`.

    The results grow with the corpus and compress so well that file sizes underestimate them, so they are never
    broadcast. A shuffle hash join avoids sorting the texts.
    """
    return rows.join(results.hint("shuffle_hash"), "key", how)


def from_keyed_rows(
    rows: DataFrame, docs: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Restore the columns of `docs` from keyed rows and add `extra_cols`, replacing columns of the same name."""
    columns = {
        name.lower() if name.lower() in extra_cols else name: (
            F.col(name) if name == "text" else F.col("row")[name]
        )
        for name in docs.columns
    }
    return rows.select(
        *[column.alias(name) for name, column in (columns | extra_cols).items()]
    )

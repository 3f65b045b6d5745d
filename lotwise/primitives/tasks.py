"""Helpers for running order-dependent Python code in Spark tasks, using Arrow for input and output."""

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.session import rows_per_task

_ROWS_PER_BATCH = 10_000

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as named tuples, preserving row order.

    Unlike `applyInPandas`, this holds one Arrow batch in memory at a time instead of a whole group, and
    nullable 64-bit keys do not lose precision.
    """
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = partial(tuple.__new__, namedtuple("Row", column_names))
        rows = map(
            make_row,
            chain.from_iterable(
                zip(*map(_to_python_values, batch.columns)) for batch in batches
            ),
        )
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(values) for values in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, leaving nested lists as NumPy arrays.

    Much faster than `to_pylist`, which builds an Arrow scalar per value.
    """
    if column.null_count == len(column):
        return [None] * len(column)
    if not column.null_count:
        return np.asarray(column).tolist()
    values = np.full(len(column), None)
    values[np.asarray(column.is_valid())] = np.asarray(column.drop_null())
    return values.tolist()


def map_sorted_blocks(
    df: DataFrame,
    order: Sequence[str],
    func: Callable[[Sequence], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Sort `df` and apply `func` to consecutive blocks of bounded size.

    Block boundaries can fall anywhere, even between rows with the same sort key.
    """
    block_size = rows_per_task(df.sparkSession)

    def process_partition(partition: Iterator) -> Iterator[tuple]:
        for block in batched(partition, block_size):
            yield from func(block)

    return map_rows(
        df.repartitionByRange(*order).sortWithinPartitions(*order),
        process_partition,
        schema,
    )

"""Helpers for applying Python functions to a corpus column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooptrace.llm.corpus import select_columns, text_or_empty

_TARGET_CHUNK_SIZE = 2**21


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes, so even malformed text can be passed to Python."""
    return text_or_empty().cast("binary")


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose last column holds about two million bytes or list items."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        chunk_ids = (
            np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
            // _TARGET_CHUNK_SIZE
        )
        _, offsets, row_counts = np.unique(
            chunk_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, row_counts)


def map_values(
    df: DataFrame,
    input_col: Column,
    mapper_factory: Callable[[], Callable[[list], Iterable[tuple]]],
    schema: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Map a Python function over ``input_col`` without a shuffle.

    The result has ``passthrough_cols`` followed by the columns in ``schema``, which take precedence
    on a name collision. Each task calls ``mapper_factory`` once. The returned function maps a list
    of values (bytes, or NumPy arrays for an array column) to one tuple per value.
    """
    added_schema = StructType.fromDDL(schema)
    added_types = to_arrow_schema(added_schema).types
    input_df = df.select(
        *select_columns(passthrough_cols, without=added_schema.names), input_col
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    positional_names = [f"c{index}" for index in range(len(input_df.columns))]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for chunk in split_batches(batches):
            *passthrough, values = chunk.columns
            outputs = zip(*mapper(list(values.to_numpy(zero_copy_only=False))))
            yield pa.record_batch(
                [*passthrough, *map(pa.array, outputs, added_types)],
                output_schema.names,
            )

    return input_df.toDF(*positional_names).mapInArrow(map_partition, output_schema)

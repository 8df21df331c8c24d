"""Run vectorized Python over Arrow batches, in slices that bound a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.columns import PASSTHROUGH_COL, pack_passthrough, unpack_passthrough
from tallymill.session import add_package_to_worker_path

Columns = Sequence[Any]

_SLICE_ITEMS = 1 << 19


def slices(
    batches: Iterable[pa.RecordBatch], column: str, items: int = _SLICE_ITEMS
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts or lists in `column` add up to about so many bytes or items, or to one row."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        filled = np.cumsum(sizes.to_numpy(), dtype=np.int64) // items
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(filled, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def rows_to_columns(rows: Iterable[Sequence[Any]]) -> Columns:
    """Rows as columns. No rows give no columns, which `map_batches` skips."""
    return list(zip(*rows))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """`mapInArrow` for a function that yields its columns as Arrow arrays, NumPy arrays or lists."""
    add_package_to_worker_path(rows.sparkSession)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in filter(len, function(batches)):
            arrays = [
                values if isinstance(values, pa.Array) else pa.array(values, field.type)
                for values, field in zip(columns, layout, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=layout.names)

    return rows.mapInArrow(run, fields)


def map_rows(
    rows: DataFrame,
    keep: Sequence[str],
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_items: int = _SLICE_ITEMS,
) -> DataFrame:
    """The columns in `keep`, followed by those that `compute` makes of Arrow arrays of the inputs, row for row.

    The first input is a text or a list that is never null; its size decides how many rows are taken at once.
    """
    narrow = rows.select(
        pack_passthrough(keep),
        *(column.alias(f"input{place}") for place, column in enumerate(inputs)),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, "input0", slice_items):
            carried, *values = batch.columns
            yield [carried, *compute(*values)]

    return unpack_passthrough(
        map_batches(
            narrow,
            run,
            StructType([narrow.schema[PASSTHROUGH_COL], *StructType.fromDDL(schema)]),
        ),
        keep,
    )

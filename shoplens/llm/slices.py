"""Columns computed by Python for a few rows at a time, so memory doesn't grow with an Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 1 << 19


def row_slices(sizes: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs of whole rows of about ``limit`` bytes."""
    start = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= limit or i == len(sizes) - 1:
            yield start, i + 1 - start
            start, total = i + 1, 0


def array_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A text, binary or list column in runs of whole rows of about ``limit`` bytes."""
    sizes = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
    for start, count in row_slices(pc.fill_null(sizes, 0).to_pylist(), limit):
        yield column.slice(start, count)


def with_sliced(rows: DataFrame, name: str, kind: T.DataType, source: str, prepare: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """Add column ``name``, made from the text, binary or list column ``source``.

    Each task calls ``prepare`` once and the function it returns for every slice.
    Each slice goes back to Spark before the next one is read. A column that is
    called ``name`` already is replaced; the others stay as they are.
    """
    others = rows.select(*[f"`{c}`" for c in rows.columns if c != name or c == source])
    kept = [i for i, c in enumerate(others.columns) if c != name]
    at, made = others.columns.index(source), to_arrow_type(kind)
    schema = T.StructType([others.schema[i] for i in kept]).add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = prepare()
        for batch in batches:
            start = 0
            for column in array_slices(batch.column(at)):
                part = batch.slice(start, len(column))
                start += len(column)
                new = make(column).cast(made)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), new], names=schema.names)

    return others.mapInArrow(run, schema)

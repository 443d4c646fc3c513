"""Running a Python function over a text column in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def without(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Column names of ``rows`` that do not clash with ``names``, ignoring case."""
    taken = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in taken]


def slices(batch: pa.RecordBatch, column: str, slice_bytes: int, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch, each with about ``slice_bytes`` of text or one row.

    ``row_bytes`` counts for each row besides its text.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) + row_bytes
    part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(
    rows: DataFrame,
    column: str,
    added: StructType,
    start: Callable[[], Callable[[list], Iterable]],
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> DataFrame:
    """Append the columns ``added``, computed from one text (or binary) column.

    ``start`` runs once per task and returns the function that maps a list of
    values to one sequence per added column.  A column of ``rows`` with the name
    of an added one is replaced, the text column included.
    """
    kept = without(rows, added.names)
    schema = StructType([rows.schema[name] for name in kept] + added.fields)
    types = [to_arrow_type(field.dataType) for field in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, column, slice_bytes, row_bytes):
                values = work(part.column(column).to_pylist())
                arrays = [part.column(name) for name in kept]
                arrays += [pa.array(value, kind) for value, kind in zip(values, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return rows.mapInArrow(run, schema)

"""Running a plain function over whole texts, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utf8(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a missing text is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def rows_of(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple]:
    """The values of each row, taken out of the batch a few rows at a time, as texts may be long."""
    for at in range(0, batch.num_rows, step):
        yield from zip(*(column.to_pylist() for column in batch.slice(at, step).columns))


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``function`` with the values of each row; it gives any number of output rows.

    Rows are written out in batches of bounded length, so an input row that
    gives many output rows does not fill the memory.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for values in rows_of(batch):
                for row in function(*values):
                    rows.append(row)
                    size += 100 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
                    if size >= 4_000_000:
                        yield _batch(rows, fields)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, fields)

    return df.mapInArrow(run, schema)


def map_arrays(df: DataFrame, function: Callable[..., tuple | None], schema: str) -> DataFrame:
    """As ``map_rows``, for functions that give a tuple of equally long numpy columns."""
    import numpy as np

    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple] = []
            size = 0
            for values in rows_of(batch):
                part = function(*values)
                if part is not None and len(part[0]):
                    parts.append(part)
                    size += len(part[0])
                if size >= 200_000:
                    yield joined(parts)
                    parts, size = [], 0
            if parts:
                yield joined(parts)

    def joined(parts: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*parts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=fields
        )

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=fields
    )

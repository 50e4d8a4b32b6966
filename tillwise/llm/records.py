"""Passing rows through Arrow tasks one by one, for work that follows the order of a group's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256


def map_records(rows: DataFrame, change: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType) -> DataFrame:
    """``change`` applied to the stream of each partition's rows; at most ROWS_AT_ONCE results wait in a task."""
    arrow = to_arrow_schema(schema)

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE))
        done: list[tuple] = []
        for record in change(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns), strict=True)):
            done.append(record)
            if len(done) == ROWS_AT_ONCE:
                yield _batch(done, arrow)
                done = []
        if done:
            yield _batch(done, arrow)

    return rows.mapInArrow(changed, schema)


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*records, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)

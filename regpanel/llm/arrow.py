"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def unused_name(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column has it in any case."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def map_rows(rows: DataFrame, make_rows: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], schema: str) -> DataFrame:
    """Applies ``make_rows`` to each partition's batches and collects the tuples it yields into rows.

    Output batches hold at most 2,000 rows, so long values never pile up in a task.
    """
    kind = StructType.fromDDL(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(kind)
        held: list[tuple] = []
        for row in make_rows(batches):
            held.append(row)
            if len(held) == 2_000:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return rows.mapInArrow(apply, kind)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)

"""Small helpers between Arrow batches and Python values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


# Values of a column that are held as Python objects at a time.
SLICE_ROWS = 256


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty. Only a slice of the column is converted at a time."""
    for begin in range(0, len(column), SLICE_ROWS):
        for value in column.slice(begin, SLICE_ROWS).cast(pa.large_binary()).to_pylist():
            yield value or b""


def map_batches(df: DataFrame, schema: str, work: Callable[..., Iterator[dict] | Iterable[dict]],
                made: Callable[[], object] | None = None) -> DataFrame:
    """Run ``work`` on each batch; it yields columns by name, in the order of ``schema``.

    What ``made`` returns is made once per task, handed to ``work`` with each batch and let go
    with the task, so that a worker process holds nothing of it for the stages that follow.
    """

    def run(batches):
        extra = (made(),) if made else ()
        for batch in batches:
            for columns in work(batch, *extra):
                yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)

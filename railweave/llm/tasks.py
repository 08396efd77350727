"""Running NumPy code on the partitions of a DataFrame, a bounded amount at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railweave.llm.arrays import run_offsets
from railweave.session import add_package_to_worker_path

Batches = Iterable[pa.RecordBatch]
# Some result rows, as one NumPy array, Arrow array or list per column.
Columns = Sequence


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``work`` to the Arrow batches of each partition; it yields columns of ``schema``."""
    add_package_to_worker_path(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            typed = [
                _as_type(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.RecordBatch.from_arrays(typed, schema=fields)

    return rows.mapInArrow(run, struct)


def group_batches(
    batches: Batches, key: str, max_bytes: float = float("inf")
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by an integer ``key`` into one batch per key.

    A group that outgrows ``max_bytes`` comes in several batches.
    """
    held, held_key, held_bytes = [], None, 0
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            if held and (keys[start] != held_key or held_bytes > max_bytes):
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
            held.append(batch[start:end])
            held_key = keys[start]
            held_bytes = held_bytes + held[-1].nbytes
    if held:
        yield pa.concat_batches(held)


def _as_type(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

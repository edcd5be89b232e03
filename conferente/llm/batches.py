"""Utilities for processing Spark rows with NumPy in bounded chunks and packing small records."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from conferente.llm.arrays import to_list_array, iter_bounded_slices

# Kernels need tens of bytes of memory per input byte, so keep chunks small.
CHUNK_BYTES = 2 * 2**20


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `column`, or a single larger row."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _slice_by_bytes(batch[column], max_bytes))


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs `kernel` on about `max_bytes` of its first column at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = _slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object, including its class definition, once to each Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Pack records sorted by destination into one row per `destination`, with a list per column.

    Shuffle cost is dominated by per-row overhead when records are only a few bytes each.
    """
    unique_destinations, starts = np.unique(destinations, return_index=True)
    offsets = np.append(starts, len(destinations))
    packed = {name: to_list_array(values, offsets) for name, values in columns.items()}
    return pa.table({"destination": unique_destinations.astype(np.int64), **packed})


def unpack_records(packed: pa.Table) -> dict[str, pa.Array]:
    """Flatten packed rows into record columns, repeating scalar values for each record in a row."""
    columns = {name: packed[name].combine_chunks() for name in packed.column_names}
    del columns["destination"]
    list_columns = [
        name for name, values in columns.items() if pa.types.is_list(values.type)
    ]
    parent_indices = pc.list_parent_indices(columns[list_columns[0]])
    return {
        name: values.flatten() if name in list_columns else values.take(parent_indices)
        for name, values in columns.items()
    }


class _PickleByValue:
    """Force cloudpickle: broadcasts use plain pickle, which stores our classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    return iter_bounded_slices(
        pc.binary_length(values).fill_null(0).to_numpy(), max_bytes
    )

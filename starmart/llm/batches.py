"""Conversions between Arrow record batches and per-document arrays inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_CHUNK = 128
_CHUNK_BYTES = 1 << 20


def split_batches(batches: Batches, column: str) -> Batches:
    """Split batches into chunks of about 1 MiB of a text column, for steps whose output is many times their input."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _CHUNK_BYTES
        )
        for start, stop in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(chunk_ids)]
        ):
            yield batch.slice(start, stop - start)


def iter_rows(*columns: pa.Array) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting in small chunks to avoid a second copy of the batch in memory."""
    for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
        yield from zip(
            *(column.slice(start, _ROWS_PER_CHUNK).to_pylist() for column in columns),
            strict=True
        )


def iter_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the rows as zero-copy NumPy views. A null row yields an empty array."""
    values = column.values.to_numpy()
    return (values[start:stop] for start, stop in pairwise(column.offsets.to_pylist()))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one row per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    )

"""Handle Arrow batches inside a task."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it, so executors need no installation."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], table_bytes: int = 4 << 20
) -> Iterator[pa.Table]:
    """Join batches into tables of about `table_bytes`, on which vectorised calls pay off."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= table_bytes:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def as_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with a row for each."""
    return arrays.combine_chunks().flatten().to_numpy().reshape(len(arrays), -1)


def group_row_indices(keys: np.ndarray) -> list[np.ndarray]:
    """The row numbers of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)


register_pickle_by_value(__name__)

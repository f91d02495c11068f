"""Ragged NumPy arrays and helpers that slice Arrow batches to limit per-task memory use."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target size of a text slice, chosen so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@dataclass(frozen=True)
class Ragged:
    """A flattened ragged array in which row `i` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        """Create a ragged array from an Arrow list array that contains no nulls."""
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        """Sum the integers in each row, wrapping on 64-bit overflow."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Apply `func` to batches sliced by ``text`` size, producing the columns of `schema`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return docs.mapInArrow(map_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a scalar Arrow UDF that applies `func` to a text column one slice at a time."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return F.arrow_udf(map_batch, return_type)

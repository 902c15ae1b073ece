"""Ragged arrays backed by flat NumPy arrays, and Spark functions that process them in small chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.base import ColumnOrName

# Bytes of text processed at a time. This bounds worker memory regardless of Spark's Arrow batch size.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> "Ragged":
        """View the bytes of a binary or string array as values of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
            if len(array)
            else lengths_to_bounds([])
        )
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_bytes(cls, rows: list[bytes], dtype: np.dtype | str = "u1") -> "Ragged":
        return cls.from_binary(pa.array(rows, pa.large_binary()), dtype)

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[row_indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def chunks(self, max_size: int) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield ``(row_slice, chunk)`` pairs of whole rows with at most ``max_size`` values, or one oversized row."""
        for row_slice in iter_chunk_slices(self.bounds, max_size):
            bounds = self.bounds[row_slice.start : row_slice.stop + 1]
            yield row_slice, Ragged(
                self.values[bounds[0] : bounds[-1]], bounds - bounds[0]
            )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_chunk_slices(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows spanning at most ``max_size`` values; an oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Combine the unsigned 64-bit integers along the last axis into one hash per row."""
    hashes = np.zeros(matrix.shape[:-1], np.uint64)
    for column in range(matrix.shape[-1]):
        hashes = mix64(hashes + matrix[..., column])
    return hashes


def as_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make text safe to decode in Python: null becomes an empty string and invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: ColumnOrName,
    processor_factory: Callable[[], Callable[[Ragged], pa.Array]],
    result_type: str,
) -> Column:
    """Apply an Arrow UDF to the UTF-8 bytes of ``sanitize_utf8(text)``, one chunk of whole texts at a time.

    ``processor_factory`` is called once per task, so the function it returns can hold lookup tables and caches.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = None
        for batch in batches:
            processor = processor or processor_factory()
            for _, texts in Ragged.from_binary(batch).chunks(CHUNK_BYTES):
                yield processor(texts)

    # The UDF is deterministic, but is marked otherwise so that Spark does not re-evaluate it for every filter on it.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_utf8(text)
    )

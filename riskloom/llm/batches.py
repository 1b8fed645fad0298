"""Working through Arrow batches inside tasks, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import ship_package

SLICE_SIZE = 1 << 20


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def map_slices(
    rows: DataFrame,
    column: str,
    kernel: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``kernel``, which returns an array for each of the ``columns``, to slices of rows.

    Beyond its first row, a slice holds at most ``slice_size`` bytes or elements in ``column``.
    """
    ship_package(rows.sparkSession)
    schema = arrow_schema(columns)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[column]
            measure = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            slice_numbers = (
                np.cumsum(measure(values).fill_null(0).to_numpy() + 1) // slice_size
            )
            for start, end in pairwise(find_run_boundaries(slice_numbers)):
                yield pa.record_batch(list(kernel(batch[start:end])), schema=schema)

    return rows.mapInArrow(work, columns)


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets that bound each string."""
    _, offsets, content = (wide := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def cut(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`flatten`, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class WordSplitter:
    """Splits texts at the given ASCII characters, and lower-cases A to Z."""

    def __init__(self, separators: bytes):
        self._separators = separators
        self._is_word_byte = bytes(byte not in separators for byte in range(256))
        self._lower = bytes(range(256)).lower()

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in order, and the word numbers that bound each text."""
        content, text_bounds = flatten(texts)
        raw = content.tobytes()
        inside = np.frombuffer(raw.translate(self._is_word_byte), bool)
        may_break = np.ones(len(raw) + 1, bool)
        may_break[1:-1] = inside[1:] != inside[:-1]
        may_break[text_bounds] = True
        starts = np.flatnonzero(inside & may_break[:-1])
        lengths = np.flatnonzero(inside & may_break[1:]) + 1 - starts
        letters = np.frombuffer(raw.translate(self._lower, self._separators), np.uint8)
        return cut(letters, np.append(0, np.cumsum(lengths))), np.searchsorted(
            starts, text_bounds
        )

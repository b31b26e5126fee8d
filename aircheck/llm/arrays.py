"""Numpy and Arrow helpers for work inside a task. Ragged rows are a flat array and the length of each row."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_BATCH = 4 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the SplitMix64 step."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def get_row_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row begins in the flat array."""
    return np.cumsum(lengths) - lengths


def get_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given lengths, end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - get_row_offsets(lengths), lengths
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the row before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Ragged rows as an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier element gets a slice of its own."""
    ends, first = np.cumsum(weights), 0
    while first < len(ends):
        last = max(
            first + 1,
            int(np.searchsorted(ends, ends[first] - weights[first] + limit, "right")),
        )
        yield slice(first, last)
        first = last


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    """The UTF-8 length of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def in_steps(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds a bounded amount of ``text``."""
    for batch in batches:
        for part in iter_bounded_slices(get_byte_lengths(batch["text"]), limit):
            yield batch[part]
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would hold on to it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def concat_utf8_bytes(texts: pa.Array) -> pa.Buffer:
    """The UTF-8 bytes of all texts end to end, with null as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    together = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(together, pa.scalar(b"", pa.large_binary()))[0].as_buffer()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of non-null texts, as ragged rows."""
    wide = str(concat_utf8_bytes(texts), "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, np.uint32), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def fold_windows(
    values: np.ndarray,
    lengths: np.ndarray,
    width: int,
    shifted: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Fold every ``width`` consecutive values of each row by ``shifted(so_far) + value``, as ragged rows.

    A shorter row is padded with zeros to one window, and an empty row has none.
    """
    missing = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if missing.any():
        values = np.insert(values, np.repeat(np.cumsum(lengths), missing), 0)
        lengths = lengths + missing
    folded = values.copy()
    for step in range(1, width):
        folded = shifted(folded)
        folded[:-step] += values[step:]
    is_whole = np.ones(len(values), bool)
    is_whole[np.cumsum(lengths)[lengths > 0, None] - np.arange(1, width)] = False
    return folded[is_whole], np.maximum(lengths - width + 1, 0)


def hash_windows(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A polynomial hash of each of the ``fold_windows`` of unsigned values."""
    return fold_windows(
        values,
        lengths,
        width,
        lambda hashes: np.multiply(hashes, 0x9E3779B1, out=hashes),
    )

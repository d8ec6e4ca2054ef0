"""Array helpers for the work that tasks do on Arrow batches."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

MAX_BATCH_BYTES = 1 << 19
# What a row weighs besides its text, which bounds the number of rows in a run.
ROW_BYTES = 128


def returns_memory(kernel: Callable) -> Callable:
    """Have a function give the memory that it frees back to the system.

    Python workers outlive their tasks. With Arrow's own allocator each would keep the most that it
    ever used, also while the executor's JVM needs all of its heap.
    """

    @wraps(kernel)
    def returning(*arguments: object) -> object:
        earlier = pa.default_memory_pool()
        pool = pa.system_memory_pool()
        pa.set_memory_pool(pool)
        try:
            return kernel(*arguments)
        finally:
            # A pool is only released while it is the default one.
            pool.release_unused()
            pa.set_memory_pool(earlier)
            earlier.release_unused()

    return returning


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs that weigh at most `limit`. A heavier item is a run of its own."""
    ends = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(ends):
        reach = ends[start] - weights[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
        yield slice(start, stop)
        start = stop


def text_batch_slices(texts: pa.Array, limit: int = MAX_BATCH_BYTES) -> Iterator[slice]:
    """Runs of whole texts that are small enough to be expanded into per-character arrays."""
    return batch_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def sanitize_text(text: Column | str) -> Column:
    """The text with null as empty and broken UTF-8 replaced, as the Python kernels expect it."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, *, once: bool = False
) -> Column:
    """A column that `kernel` computes from bounded runs of the column `text`.

    `once` keeps the optimiser from computing it a second time for a filter or a join on it.
    """

    @returns_memory
    def over_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[run]) for run in text_batch_slices(texts)]
        )

    function = arrow_udf(over_runs, result_type)
    return (function.asNondeterministic() if once else function)(sanitize_text("text"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several concatenated runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_equal_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(ordered))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one array of lower-case code points, and the offsets of the texts in it.

    Whatever is not a letter becomes 0. Each text starts with a 0, and one more ends the array.
    """
    strings = texts.to_pylist()
    codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    folded = np.zeros(codes.max() + 1, np.uint32)
    for code in np.flatnonzero(np.bincount(codes)):
        if chr(code).isalpha():
            folded[code] = ord(chr(code).lower()[0])
    return folded.take(codes), lengths_to_offsets(
        np.array([len(string) + 1 for string in strings], int)
    )

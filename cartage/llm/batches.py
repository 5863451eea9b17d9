"""NumPy text utilities for operators that process Arrow batches inside Spark tasks.

A batch of strings or lists is stored as one flat array plus ``offsets``: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Batches are processed in chunks, so a task's memory use
scales with the chunk size and the longest text rather than with the partition size.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from cartage.functions.columns import named

CHUNK_BYTES = 1 << 20

# Lookup table of ASCII whitespace, indexed by byte value.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SPACE = re.compile(rb"\s")

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def to_utf8(text: Column) -> Column:
    """Cast a text column to bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def to_valid_utf8(text: Column) -> Column:
    """Like :func:`to_utf8`, but replace invalid UTF-8 sequences with U+FFFD."""
    return to_utf8(make_valid_utf8(text.cast("string")))


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a binary column, one chunk at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_per_batch(batches):
            for chunk in iter_chunks(unpack(texts)[1], chunk_bytes):
                yield func(texts[chunk])

    return arrow_udf(process_batches, return_type)


def release_memory_per_batch(batches: Iterable) -> Iterator:
    """Yield each batch, then release unused Arrow memory to the operating system.

    Spark keeps idle workers for later stages, and with Arrow's default allocator each of them
    would retain its peak memory.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        for batch in batches:
            yield batch
            default_pool.release_unused()
            system_pool.release_unused()
    finally:
        pa.set_memory_pool(default_pool)


def select_id_and_fields(
    df: DataFrame, id_column: str, struct_col: Column
) -> DataFrame:
    """Select the id and the fields of ``struct_col``, avoiding clashes with other column names."""
    projected_df = df.select(named(id_column).alias("id"), struct_col.alias("fields"))
    return projected_df.select(col("id").alias(id_column), "fields.*")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that no key spans two of them. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        elif pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = strings.type in (pa.large_binary(), pa.large_string())
    _, offsets, data = strings.buffers()
    dtype = np.dtype(np.int64 if is_large else np.int32)
    offsets = np.frombuffer(
        offsets, dtype, len(strings) + 1, strings.offset * dtype.itemsize
    )
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return the list offsets into ``column.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_chunks(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items totaling at most ``limit`` values; a larger item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_windows(
    data: np.ndarray, size: int, delimiter: re.Pattern = _SPACE
) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes, ending before a ``delimiter`` to keep words intact."""
    start = 0
    while start < len(data):
        match = delimiter.search(data.data, start + size)
        end = match.start() if match else len(data)
        yield slice(start, end)
        start = end


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 32
    values *= np.uint64(_BASE)
    values ^= values >> 29
    return values


class SubstringHashes:
    """Computes the Karp-Rabin hash of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        terms = np.cumprod(np.full(len(data), _BASE, np.uint64))
        terms *= data.astype(np.uint16) + 1
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._rewind = np.cumprod(np.full(len(data), _INVERSE_BASE, np.uint64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._rewind[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` bytes."""
        sums = self._sums[width:] - self._sums[:-width]
        return mix64(sums * self._rewind[: len(sums)])


class WordSpans(NamedTuple):
    """Start and end positions of the words in a chunk, with offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(in_word: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the runs of bytes marked in ``in_word``, splitting them at text boundaries."""
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(in_word))]
    is_start[boundaries], is_end[boundaries - 1] = (
        in_word[boundaries],
        in_word[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets)
    )


def ngram_hashes(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into a hash of the n-gram that starts at each word.

    Return the hashes and a mask of the n-grams that fit entirely within their text.
    """
    hashes = words.copy()
    for shift in range(1, n):
        hashes = mix64(hashes)
        hashes[:-shift] += words[shift:]
    return hashes, np.arange(len(words)) + n <= np.repeat(offsets[1:], np.diff(offsets))


class StringMemoizer:
    """Calls ``compute`` on distinct strings only, and caches results until the cache is full.

    Frequent strings tend to appear early, so the cache works well without eviction.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1 << 19
    ):
        self._compute, self._capacity = compute, capacity
        self._strings = pa.array([], pa.binary())
        self._answers = None

    def __call__(self, strings: pa.Array) -> pa.Array:
        n_cached = len(self._strings)
        encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        results = self._compute(encoded.dictionary[n_cached:])
        if n_cached:
            results = pa.concat_arrays([self._answers, results])
        max_items = (
            np.searchsorted(unpack(encoded.dictionary)[1], 32 * self._capacity, "right")
            - 1
        )
        cache_size = min(self._capacity, int(max_items))
        self._strings, self._answers = (
            encoded.dictionary[:cache_size],
            results[:cache_size],
        )
        return results.take(encoded.indices[n_cached:])

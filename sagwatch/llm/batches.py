"""Utilities for processing a task's texts as Arrow and NumPy arrays in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sagwatch.session import make_package_importable

# Target number of text bytes processed at once. A longer text gets its own slice.
SLICE_BYTES = 6 * 2**20

# A worker stops caching new words once the cached words and their results reach this size.
MAX_CACHE_BYTES = 16 * 2**20


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Broadcast ``func``, including any model it holds, and return an Arrow UDF that applies it to slices of texts."""
    make_package_importable(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_slices(texts):
            results.append(broadcast_func.value(texts[row_slice]))
            release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Each library has its own allocator, and Spark reuses Python workers, so a worker would otherwise retain
    the peak allocation of both in every later stage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split the texts into contiguous slices of similar size, each up to roughly ``SLICE_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total_bytes = int(ends[-1]) if len(ends) else 0
    split_points = np.searchsorted(
        ends, np.linspace(0, total_bytes, total_bytes // SLICE_BYTES + 2)[1:-1]
    )
    return (
        slice(start, end)
        for start, end in pairwise(np.unique([0, *split_points, len(texts)]).tolist())
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. An empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offset into it."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten().dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), word_lists.offsets.to_numpy()
        )._without_empty()

    def letters_only(self) -> "Words":
        """Lowercase the words and strip everything except letters and combining marks."""
        letters = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), r"[^\pL\pM]+", ""
        ).dictionary_encode()
        return Words(
            letters.dictionary, letters.indices.to_numpy()[self.codes], self.offsets
        )._without_empty()

    def _without_empty(self) -> "Words":
        empty = np.flatnonzero(self.codes == pc.index(self.distinct, "").as_py())
        return Words(
            self.distinct,
            np.delete(self.codes, empty),
            self.offsets - np.searchsorted(empty, self.offsets),
        )


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a boundary space on both sides and return the flattened code points and word offsets."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_offsets(pc.utf8_length(padded).to_numpy())


class WordCache:
    """Memoizes an expensive function of distinct words across slices.

    Frequent words tend to appear first, so there is no eviction: the cache stops growing when it is full.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([*self._results, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= MAX_CACHE_BYTES:
            self._words, self._results = pa.concat_arrays([self._words, new_words]), [
                results
            ]
        return results.take(cache_indices)


def encode_by_word(
    texts: pa.Array, split_points: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word once.

    A word begins at the start of each text and at each byte offset in ``split_points``.
    """
    data, offsets = flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[split_points] = is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    words = to_binary_array(data, starts).view(pa.string()).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values in place."""
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes

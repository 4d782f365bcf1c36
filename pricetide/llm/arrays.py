"""Helpers for working on a batch of texts as flat numpy arrays inside a task.

A ragged array is a flat array with `offsets`: row `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in portions of about `text_bytes`, which bounds a task's memory. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // text_bytes)
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every row of a ragged array, 0 for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the stretches in which none of the equally long `keys` changes."""
    is_edge = np.zeros(len(keys[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for key in keys:
        is_edge[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_edge)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The rows of a ragged array as byte strings, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_ragged_array(
    strings: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Texts or byte strings without nulls as one ragged array of `dtype`."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def deduplicate_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of a ragged array with their offsets, and for every row which of them it is."""
    coded = to_binary_array(values, offsets).dictionary_encode()
    return *to_ragged_array(coded.dictionary, values.dtype), coded.indices.to_numpy()


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the output function of SplitMix64."""
    mixed = numbers.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash and byte length of every word, with A-Z lower-cased, and each text's offsets into both."""
    data, offsets = to_ragged_array(
        pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), " " * 8, "")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T

    # A word is read eight bytes at a time, and each load is hashed with its distance from the word's end.
    loads = lengths_to_offsets((ends - starts + 7) // 8)
    word = offsets_to_row_indices(loads)
    at = starts[word] + 8 * (np.arange(len(word)) - loads[word])
    left = ends[word] - at
    eights = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[at]
        & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    )
    return (
        row_sums(splitmix64(eights ^ splitmix64(left)), loads),
        ends - starts,
        np.searchsorted(starts, offsets),
    )


def sort_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A ragged array with every row sorted and rid of repeats."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    firsts = find_run_offsets(values, offsets_to_row_indices(offsets))[:-1]
    return values[firsts], np.searchsorted(firsts, offsets)

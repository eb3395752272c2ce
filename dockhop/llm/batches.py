"""Vectorised helpers for processing Arrow batches within a task.

Variable-length rows are stored as a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_VALUES = 2 << 20


def iter_bounded_slices(
    columns: Iterable[pa.Array], max_size: int = MAX_SLICE_VALUES
) -> Iterator[pa.Array]:
    """Slice string or list arrays at row boundaries into about ``max_size`` bytes or values each.

    Memory use then depends on this limit and the longest row rather than on Spark's batch size.
    """
    for column in columns:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
            // max_size
        )
        starts = np.flatnonzero(run_start_mask(slice_ids))
        for start, length in zip(starts, np.diff(starts, append=len(column))):
            yield column.slice(start, length)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating nulls as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the vocabulary, each token's index into it, and the row offsets.

    Splits on ASCII whitespace: space and the control characters from tab to carriage return.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words, offsets = from_lists(word_lists)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets

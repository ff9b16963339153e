"""Vectorized operations on ragged arrays, stored as flat values and segment lengths."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and lengths, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths)


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield the fewest balanced slices of total size up to about ``limit``, keeping items whole."""
    end_offsets = np.cumsum(sizes)
    total = int(end_offsets[-1]) if len(end_offsets) else 0
    num_slices = max(1, math.ceil(total / limit))
    bounds = np.searchsorted(
        end_offsets, np.arange(1, num_slices) * total / num_slices, side="right"
    )
    for start, stop in pairwise(sorted({0, *bounds.tolist(), len(end_offsets)})):
        yield slice(start, stop)


def count_row_occurrences(*columns: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each row, given columns of integer codes from 0 to 2**31."""
    codes = columns[0].astype(np.int64)
    for column in columns[1:]:
        codes, _ = pd.factorize(codes * (int(column.max(initial=0)) + 1) + column)
    return np.bincount(codes)[codes]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of ``texts`` in order, and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    word_counts = segment_sums(
        np.asarray(non_empty), np.asarray(tokens.value_lengths())
    )
    return tokens.flatten().filter(non_empty).dictionary_encode(), word_counts


def concat_text_bytes(texts: pa.Array) -> pa.Buffer:
    """Concatenate the bytes of all ``texts`` into a single buffer."""
    binary = texts.cast(pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join(to_list_array(binary, np.array([len(binary)])), separator)[
        0
    ].as_buffer()

"""Task-local steps of the Jaccard join: shingle ordering, prefix filtering and verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lakeload.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from lakeload.llm.ngram_tables import Block

# Maximum number of shared prefix shingles that a document can require of its candidates.
MAX_MATCHES = 8

# Number of shingles per membership matrix chunk, which bounds memory use.
MATRIX_COLUMNS = 2048


def shingle_sets(block: Block, shingle_size: int) -> list[np.ndarray]:
    """Return each document's sorted distinct shingles. A too-short document forms one shingle."""
    keys, sets = block.ngram_keys(shingle_size), []
    for start, end in pairwise(lengths_to_offsets(block.lengths).tolist()):
        shingles = np.sort(keys[max(start, min(start + shingle_size, end) - 1) : end])
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


def adaptive_prefix(
    shingles: np.ndarray, other_counts: np.ndarray, threshold: Fraction
) -> dict | None:
    """Sort a set by ascending frequency and choose its prefix. Return None if it cannot match.

    ``other_counts`` is the number of documents with a different set that contain each shingle.
    Matching sets share ``m`` of their first ``size - min_overlap + m`` shingles, for any ``m`` up
    to the required overlap (Wang, Li and Feng, 2012). A larger ``m`` scans more postings but leaves
    at most ``postings / m`` candidates, each costing the set's size to verify. The ``m`` with the
    lowest total cost is chosen.

    Shingles unique to this set sort first and are omitted from the result.
    """
    size = len(shingles)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    num_shared = np.count_nonzero(other_counts)
    if size == 0 or num_shared < min_overlap:
        return None
    order = np.argsort(other_counts, kind="stable")[size - num_shared :]
    choices = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    postings = np.cumsum(other_counts[order])[num_shared - min_overlap + choices - 1]
    min_matches = int(choices[np.argmin(postings + size * postings / choices)])
    prefix_length = num_shared - min_overlap + min_matches
    return {
        "size": size,
        "matches": min_matches,
        "prefix": prefix_length,
        "shingles": shingles[order],
    }


@dataclass(frozen=True)
class _Members:
    """A tile's (row, shingle) membership pairs, stored as parallel arrays."""

    rows: np.ndarray
    shingles: np.ndarray

    def where(self, mask: np.ndarray) -> "_Members":
        return _Members(self.rows[mask], self.shingles[mask])

    def matrices(self, num_rows: int) -> Iterator[np.ndarray]:
        """Yield column chunks of the row-by-shingle matrix, for shingles in at least two rows."""
        _, inverse, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[inverse]
        rows = self.rows[is_shared]
        columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        num_cols = np.count_nonzero(counts > 1)
        for start in range(0, num_cols, MATRIX_COLUMNS):
            in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
            matrix = np.zeros(
                (num_rows, -(-min(MATRIX_COLUMNS, num_cols - start) // 64) * 64), bool
            )
            matrix[rows[in_chunk], columns[in_chunk] - start] = True
            yield matrix


def find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that meet ``threshold``, across a tile's two cells or in its only cell."""
    cells, sizes, min_matches, prefix_lengths = (
        tile[name].to_numpy() for name in ("cell", "size", "matches", "prefix")
    )
    shingles, lengths = flatten_list_array(tile["shingles"])
    members = _Members(lengths_to_segment_ids(lengths), shingles)
    left = np.flatnonzero(cells == cells.min())
    right = np.flatnonzero(cells == cells.max())

    in_prefix = (
        np.arange(len(shingles))
        < (lengths_to_offsets(lengths)[:-1] + prefix_lengths)[members.rows]
    )
    prefix_matches = np.zeros((len(left), len(right)), np.float32)
    for matrix in members.where(in_prefix).matrices(len(tile)):
        prefix_matches += (
            matrix[left].astype(np.float32) @ matrix[right].astype(np.float32).T
        )
    src, dst = np.nonzero(
        prefix_matches >= np.minimum.outer(min_matches[left], min_matches[right])
    )
    src, dst = left[src], right[dst]
    max_overlaps = np.minimum(sizes[src], sizes[dst])
    pair_mask = _meets_jaccard_threshold(
        max_overlaps, sizes[src] + sizes[dst], threshold
    )
    pair_mask &= (src < dst) | (cells[src] != cells[dst])
    src, dst = src[pair_mask], dst[pair_mask]

    overlaps = np.zeros(len(src), np.int64)
    is_candidate = np.bincount(np.append(src, dst), minlength=len(tile)) > 0
    for matrix in members.where(is_candidate[members.rows]).matrices(len(tile)):
        for bits in np.packbits(matrix, axis=1).view(np.uint64).T.copy():
            overlaps += np.bitwise_count(bits[src] & bits[dst])
    is_match = _meets_jaccard_threshold(overlaps, sizes[src] + sizes[dst], threshold)
    return src[is_match], dst[is_match]


def _meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the lowest index in each row's connected component, given edges ``(src, dst)``."""
    roots = np.arange(num_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

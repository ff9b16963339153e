"""Pre-tokenize texts into pieces and cache their ids, so each distinct piece is tokenized once.

Texts are split at boundaries that no token can span, mostly between words, so concatenating the
token ids of the pieces gives exactly the ids of the full text. Splitting, deduplication and
reassembly are Arrow operations; the tokenizer only runs on pieces missing from the worker's cache.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeload.llm.arrays import (
    balanced_slices,
    concat_text_bytes,
    segment_sums,
    to_list_array,
)
from lakeload.llm.workers import BATCH_BYTES, release_memory

# Prefixes the first piece of a text, which some tokenizers treat specially. Never occurs in UTF-8.
START_MARKER = b"\xff"

# Maps each delimiter to the preceding ASCII characters that make it safe to split before it.
VISIBLE_CHARS = string.ascii_letters + string.digits + string.punctuation
SPLIT_RULES = {
    " ": VISIBLE_CHARS,
    "\n": VISIBLE_CHARS,
    ",": string.ascii_letters,
    ".": string.ascii_letters,
}

# Bytes of uncached pieces passed to the tokenizer per call.
CALL_BYTES = 64 << 10

# Per-worker cache limits: total bytes of pieces and token ids, and number of batches.
MEMORY_BYTES, MEMORY_BATCHES = 48 << 20, 512

PIECE_TYPE = pa.binary()
ID_LIST_TYPE = pa.list_(pa.int32())


def split_into_pieces(texts: pa.Array, delimiters: str) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all ``texts`` in order, and the piece count per text (at least one).

    ``delimiters`` holds keys of ``SPLIT_RULES``. Splitting before whitespace is also safe after
    U+00C0 to U+07FF (accented Latin and other small alphabets), as that range has no whitespace.
    """
    marked_texts = pc.binary_replace_slice(texts.cast(PIECE_TYPE), 0, 0, START_MARKER)
    buffer = concat_text_bytes(marked_texts)
    data = np.frombuffer(buffer, np.uint8)
    candidate_offsets = np.flatnonzero(
        _byte_lookup_table(START_MARKER + delimiters.encode())[data]
    )
    current_byte, prev_byte, second_prev_byte = (
        data[np.maximum(candidate_offsets - lag, 0)] for lag in range(3)
    )
    is_boundary = current_byte == ord(START_MARKER)
    for delimiter in delimiters:
        can_split = _byte_lookup_table(SPLIT_RULES[delimiter].encode())[prev_byte]
        if delimiter.isspace():
            can_split |= (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
        is_boundary |= (current_byte == ord(delimiter)) & can_split
    offsets = np.append(candidate_offsets[is_boundary], len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(
        PIECE_TYPE, len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )
    return pieces, np.diff(
        np.flatnonzero(current_byte[is_boundary] == ord(START_MARKER)),
        append=len(pieces),
    )


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def decode_piece(piece: bytes) -> str:
    """Decode a piece as UTF-8, removing the start marker if present."""
    return piece.removeprefix(START_MARKER).decode()


class PieceEncoder:
    """Encodes batches of texts to token ids using a function that tokenizes a list of pieces."""

    def __init__(
        self, tokenize: Callable[[list[bytes]], list[list[int]]], delimiters: str
    ):
        self._tokenize = tokenize
        self._cut_before = delimiters
        self._known = pa.schema(
            {"piece": PIECE_TYPE, "ids": ID_LIST_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, pieces_per_text = split_into_pieces(texts, self._cut_before)
        ids = _concat_id_lists(ids.take(codes) for ids, codes in self._look_up(pieces))
        return to_list_array(
            ids.flatten(),
            segment_sums(np.asarray(ids.value_lengths()), pieces_per_text),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its id list."""
        pieces, pieces_per_text = split_into_pieces(texts, self._cut_before)
        token_counts = [
            ids.value_lengths().take(codes) for ids, codes in self._look_up(pieces)
        ]
        return segment_sums(
            np.asarray(pa.chunked_array(token_counts, pa.int32())), pieces_per_text
        )

    def _look_up(self, pieces: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield, per batch, the ids of the distinct pieces and each piece's dictionary index."""
        for batch in _batch_by_bytes(pieces, 2 * BATCH_BYTES):
            dict_array = batch.dictionary_encode()
            ids = self._ids_of(dict_array.dictionary)
            release_memory()
            yield ids, dict_array.indices

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Get ids via the cache, which appends one zero-copy chunk per batch and resets when full."""
        # Hashing the batch and probing it with the cache is cheaper than the reverse.
        match_indices = pc.index_in(self._known["piece"], distinct_pieces)
        hit_indices = np.asarray(match_indices.drop_null())
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        new_pieces = distinct_pieces.take(miss_indices)
        tokenized_batches = (
            self._tokenize(batch.to_pylist())
            for batch in _batch_by_bytes(new_pieces, CALL_BYTES)
        )
        new_ids = _concat_id_lists(
            pa.array(ids, ID_LIST_TYPE) for ids in tokenized_batches
        )
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        sort_indices = np.argsort(np.append(hit_indices, miss_indices))
        ids = _concat_id_lists([*cached_ids.chunks, new_ids]).take(sort_indices)

        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        if (
            self._known.nbytes > MEMORY_BYTES
            or self._known["ids"].num_chunks > MEMORY_BATCHES
        ):
            self._known = pa.table({"piece": distinct_pieces, "ids": ids})
        return ids


def _concat_id_lists(chunks: Iterable[pa.Array]) -> pa.Array:
    return pa.chunked_array(list(chunks), ID_LIST_TYPE).combine_chunks()


def _batch_by_bytes(pieces: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    for batch_slice in balanced_slices(
        np.asarray(pc.binary_length(pieces)), batch_bytes
    ):
        yield pieces[batch_slice]

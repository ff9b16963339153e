"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file."""

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lakeload.llm.arrays import to_list_array
from lakeload.llm.corpus import load_documents, sanitized_text
from lakeload.llm.pieces import SPLIT_RULES, PieceEncoder, decode_piece
from lakeload.llm.vocabulary import read_vocabulary_file
from lakeload.llm.workers import Columns, with_arrow_columns

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern the rank files were trained with. Merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_RANK = 1 << 31


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines of ``<base64 token> <rank>`` into a token-to-rank mapping."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for each single byte")
    return ranks


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging its lowest-ranked pair, leftmost first on ties.

    A segment tree has one leaf per byte position, storing ``rank * size + position`` for the pair
    starting there, so the root gives the next merge. Each merge updates three leaves: those of the
    two merged parts and that of the preceding part. Runs in O(n log n) for n bytes.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    no_pair = NO_RANK * size
    pair_keys = [
        ranks.get(word[i : i + 2], NO_RANK) * size + i for i in range(size - 1)
    ]
    tree = [no_pair] * size + pair_keys + [no_pair]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    # Track the remaining parts in a doubly linked list of their start positions.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < no_pair:
        start = tree[1] % size
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _update_leaf(tree, size + right_start, no_pair)
        next_rank = (
            ranks.get(word[start : next_pos[end]], NO_RANK) if end < size else NO_RANK
        )
        _update_leaf(tree, size + start, next_rank * size + start)
        if (prev := prev_pos[start]) >= 0:
            _update_leaf(
                tree, size + prev, ranks.get(word[prev:end], NO_RANK) * size + prev
            )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _update_leaf(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate changed minimums upward. The root's sibling is never smaller."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


@lru_cache(maxsize=1)
def _get_worker_encoder(content: bytes, pattern: str) -> PieceEncoder:
    ranks = parse_ranks(content)
    # Unlike Python's regex engines, this one has the same Unicode classes as tiktoken's.
    pre_tokenize = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def encode_piece(piece: bytes) -> list[int]:
        words = (word.encode() for word, _ in pre_tokenize(decode_piece(piece)))
        return [token for word in words for token in merge_bytes(word, ranks)]

    # Safe split points are only known for the default pattern.
    split_before = "".join(SPLIT_RULES) if pattern == SPLIT_PATTERN else ""
    return PieceEncoder(lambda pieces: list(map(encode_piece, pieces)), split_before)


@lru_cache(maxsize=1)
def _get_worker_token_table(content: bytes) -> pa.Array:
    """Return token bytes indexed by id, with a trailing null entry for unknown ids."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def encode_texts(
    docs: DataFrame, ranks_file: str = DEFAULT_RANKS, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Null or empty text yields no ids. Long text, even a single long word, takes O(n log n). Rows are
    encoded independently, including duplicates, and empty input gives empty output. An existing
    ``token_ids`` column is replaced; other columns pass through. Requires no shuffle.
    """
    content = read_vocabulary_file(ranks_file)

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": _get_worker_encoder(content, pattern).encode(texts)}

    return with_arrow_columns(docs, encode, "token_ids array<int>", sanitized_text())


def decode_ids(df: DataFrame, ranks_file: str = DEFAULT_RANKS) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    content = read_vocabulary_file(ranks_file)

    def decode(id_lists: pa.Array) -> Columns:
        return {"decoded": _decode(id_lists, _get_worker_token_table(content))}

    return with_arrow_columns(
        df, decode, "decoded binary", col("token_ids").cast("array<int>")
    )


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    parts = tokens.take(
        np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
    )
    texts = pc.binary_join(
        to_list_array(parts, np.asarray(id_lists.value_lengths().fill_null(0))), b""
    )
    return pc.if_else(id_lists.is_valid(), texts, None)


def encode_and_decode(docs: DataFrame, ranks_file: str = DEFAULT_RANKS) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_ids` into one Python worker per task, not two."""
    content = read_vocabulary_file(ranks_file)

    def round_trip(texts: pa.Array) -> Columns:
        ids = _get_worker_encoder(content, SPLIT_PATTERN).encode(texts)
        return {
            "token_ids": ids,
            "decoded": _decode(ids, _get_worker_token_table(content)),
        }

    return with_arrow_columns(
        docs, round_trip, "token_ids array<int>, decoded binary", sanitized_text()
    )


def round_trip_digests(
    spark: SparkSession, data_dir: str, ranks_file: str = DEFAULT_RANKS
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for auditing both steps."""
    ids_as_text = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_and_decode(load_documents(spark, data_dir), ranks_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

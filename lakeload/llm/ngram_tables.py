"""Build hash-partitioned n-gram count tables and join them to each document's n-grams.

One Spark row per n-gram would shuffle many times the corpus size, so these tables are columnar:

1. Documents are packed into *blocks* of a few megabytes of text.
2. Each block's n-grams are exploded, pre-aggregated and hash-partitioned into *chunks*: rows that
   hold the ``keys`` and ``counts`` arrays for one ``block`` and one ``bucket``.
3. A shuffle by bucket co-locates its chunks. Summing them gives that partition of the count
   table, and each chunk is joined to it by key.
4. A shuffle by block returns the joined counts to their blocks, without the keys.

Each key is shuffled once per block regardless of frequency, so no word, line or passage is a hot
key. Keys are 64-bit hashes; among ten trillion distinct n-grams, one in two million collides.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, monotonically_increasing_id, zeroifnull
from xxhash import xxh3_64_intdigest

from lakeload.llm.arrays import (
    balanced_slices,
    flatten_list_array,
    lengths_to_offsets,
    split_words,
    to_list_array,
)
from lakeload.llm.corpus import document_id, sanitized_text
from lakeload.llm.workers import (
    BATCH_BYTES,
    Columns,
    ddl_to_arrow_schema,
    prepare_workers,
    release_memory,
)
from lakeload.session import get_shuffle_partitions

BLOCKS_SCHEMA = "block long, doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary"
CHUNKS_SCHEMA = "bucket long, block long, keys array<long>, counts array<int>"
JOINED_CHUNKS_SCHEMA = "bucket long, block long, totals array<long>"

# Each bucket must fit in one task's memory, so the bucket count scales with the corpus.
WORDS_PER_BUCKET = 1_000_000

# 2**64 divided by the golden ratio: an odd multiplier that mixes the bits of a hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Block:
    """A batch of documents stored as word hashes, numbered consecutively from ``number``."""

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        """Unpack one row produced by :func:`build_word_blocks`."""
        vocabulary = np.frombuffer(rows["vocabulary"][row_index].as_py(), "<u8")
        byte_planes = np.frombuffer(
            rows["codes"][row_index].as_buffer(), np.uint8
        ).reshape(4, -1)
        codes = np.stack(byte_planes, axis=1).view("<i4").ravel()
        lengths = np.asarray(rows["lengths"][row_index].values)
        block_id = rows["block"][row_index].as_py()
        return cls(
            block_id, rows["doc_ids"][row_index].values, lengths, vocabulary[codes]
        )

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its document."""
        return np.arange(len(self.words)) - np.repeat(
            lengths_to_offsets(self.lengths)[:-1], self.lengths
        )

    def ngram_keys(self, n: int) -> np.ndarray:
        """Return the key of the n-gram ending at each word, truncated at the document start."""
        doc_starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        keys = self.words
        for _ in range(n - 1):
            prefix_keys = np.roll(keys, 1)
            prefix_keys[doc_starts] = 0
            keys = (
                prefix_keys ^ (prefix_keys >> np.uint64(29))
            ) * HASH_MULTIPLIER + self.words
        return keys.view(np.int64)


def build_word_blocks(
    docs: DataFrame, lowercase: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Pack ``docs`` into blocks. Materialize the result, as block ids are nondeterministic."""
    prepare_workers(docs.sparkSession)
    arrow_schema = ddl_to_arrow_schema(BLOCKS_SCHEMA)

    def pack_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, lengths = split_words(lowercase(batch["text"]))
        distinct_words = words.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(map(xxh3_64_intdigest, distinct_words), "<u8")
        # Split into byte planes (all first bytes, then all second, etc.) for far better compression.
        byte_planes = np.asarray(words.indices, "<i4").view(np.uint8).reshape(-1, 4).T
        docs_per_block = np.array([len(batch)])
        list_columns = [
            to_list_array(batch["doc_id"], docs_per_block),
            to_list_array(lengths, docs_per_block),
        ]
        binary_columns = [[vocabulary.tobytes()], [byte_planes.tobytes()]]
        return pa.record_batch(
            [batch["number"][:1], *list_columns, *binary_columns], schema=arrow_schema
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_lengths = np.asarray(pc.binary_length(batch["text"]))
            yield from (
                pack_block(batch[row_slice])
                for row_slice in balanced_slices(byte_lengths, 2 * BATCH_BYTES)
            )
            release_memory()

    row_id = monotonically_increasing_id().alias("number")
    numbered_docs = docs.select(row_id, document_id(), sanitized_text().alias("text"))
    return numbered_docs.mapInArrow(pack_partition, BLOCKS_SCHEMA)


def count_words(blocks: DataFrame) -> int:
    """Return the total number of words across all blocks."""
    lengths = blocks.select(explode("lengths").alias("length"))
    return lengths.agg(zeroifnull(F.sum("length"))).first()[0]


def choose_bucket_count(blocks: DataFrame, num_words: int) -> int:
    """Return a bucket count large enough to bound bucket size and balance shuffle partitions."""
    return max(
        math.ceil(num_words / WORDS_PER_BUCKET),
        4 * get_shuffle_partitions(blocks.sparkSession),
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(
                    func(Block.of(batch, row_index)), schema=arrow_schema
                )

    return blocks.mapInArrow(map_partition, schema)


def explode_ngrams(
    blocks: DataFrame, extract_keys: Callable[[Block], np.ndarray], num_buckets: int
) -> DataFrame:
    """Count each block's keys from ``extract_keys`` and bucket them into chunks in key order."""

    def build_chunks(block: Block) -> Columns:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        hash_prefixes = (keys >> 32) + (1 << 31)
        bucket_ids, chunk_sizes = np.unique(
            hash_prefixes * num_buckets >> 32, return_counts=True
        )
        return {
            "bucket": bucket_ids,
            "block": np.full(len(bucket_ids), block.number),
            "keys": to_list_array(keys, chunk_sizes),
            "counts": to_list_array(counts.astype(np.int32), chunk_sizes),
        }

    return map_blocks(blocks, build_chunks, CHUNKS_SCHEMA)


def join_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into the count table and join the per-key ``totals`` back to each chunk.

    Chunks with a null ``block`` contribute to the totals but are excluded from the output.
    """
    arrow_schema = ddl_to_arrow_schema(JOINED_CHUNKS_SCHEMA)

    def join_bucket(rows: pa.Table) -> pa.Table:
        keys, chunk_sizes = flatten_list_array(rows["keys"])
        key_indices, _ = pd.factorize(keys, size_hint=len(keys))
        count_table = np.bincount(
            key_indices, flatten_list_array(rows["counts"])[0]
        ).astype(np.int64)
        totals = to_list_array(count_table[key_indices], chunk_sizes)
        joined_counts = pa.table(
            [rows["bucket"], rows["block"], totals], schema=arrow_schema
        )
        return joined_counts.filter(rows["block"].is_valid())

    return chunks.groupBy("bucket").applyInArrow(join_bucket, JOINED_CHUNKS_SCHEMA)


def lookup_corpus_counts(
    keys: np.ndarray, joined_counts: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus count of each of a block's keys and its index among the distinct keys.

    ``joined_counts`` holds the block's rows from :func:`join_counts`.
    """
    _, key_indices = np.unique(keys, return_inverse=True)
    totals, _ = flatten_list_array(joined_counts.sort_by("bucket")["totals"])
    return totals[key_indices], key_indices

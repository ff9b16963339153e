"""Read and write token ids as flat binary files that a training job can memory-map.

A dataset is a directory of shards in ascending ``doc_id`` order::

    shards/NAME.ids      concatenated token ids, as uint16, or uint32 if needed
    shards/NAME.offsets  each document's start offset, followed by the final end offset, as uint64
    shards/NAME.docs     document ids, as int64
    manifest/            Parquet, one row per shard with its NAME, sizes and global offsets

All numbers are little-endian. Each task attempt writes under a unique name and the manifest is
committed last, so files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, lit

from lakeload.llm.arrays import balanced_slices, flatten_list_array, to_list_array
from lakeload.llm.corpus import document_id, load_documents, sanitized_text
from lakeload.llm.vocabulary import load_vocabulary, get_worker_encoder
from lakeload.llm.workers import BATCH_BYTES, ddl_to_arrow_schema, prepare_workers
from lakeload.session import get_shuffle_partitions
from lakeload.sources import filesystem
from lakeload.workspace import scratch_path

SHARDS_SCHEMA = (
    "shard int, name string, id_bytes int, n_docs long, n_null_ids long, n_tokens long"
)
MANIFEST_SCHEMA = f"{SHARDS_SCHEMA}, doc_base long, token_base long"


@dataclass(frozen=True)
class Shard:
    """The arrays of one shard; ``shard[i]`` returns the token ids of its i-th document."""

    ids: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


def open_shard(path: str, name: str, id_bytes: int) -> Shard:
    """Memory-map a shard listed in the manifest. Remote shards are read into memory instead."""
    return Shard(
        _read_array(path, f"{name}.ids", f"<u{id_bytes}"),
        *_read_shard_index(path, name),
    )


def _read_shard_index(path: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    return _read_array(path, f"{name}.offsets", "<u8"), _read_array(
        path, f"{name}.docs", "<i8"
    )


def _read_array(path: str, file_name: str, kind: str) -> np.ndarray:
    with _open_input_file(path, file_name) as file:
        return np.frombuffer(file.read_buffer(), kind)


def _open_input_file(path: str, file_name: str) -> pa.NativeFile:
    arrow_fs, shards_dir = _locate(f"{path}/shards")
    return arrow_fs.open_input_file(f"{shards_dir}/{file_name}")


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, eos_id: int
) -> DataFrame:
    """Encode each ``text``, append ``eos_id``, write a new dataset and return its manifest.

    Texts are shuffled once, into one shard per shuffle partition. Offsets are relative to their
    shard, whose global base offset is the prefix sum over the preceding shards.

    Null or empty text is written as just ``eos_id``, and text is never truncated. Null document ids
    sort first. Rows with duplicate ids are all written, ordered by text. Empty input gives a
    dataset with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    if not 0 <= eos_id < 1 << 31:
        raise ValueError(f"{eos_id} is no token id")
    if filesystem.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a dataset")
    prepare_workers(spark)
    vocabulary = load_vocabulary(tokenizer)
    id_bytes = 2 if max(vocabulary.size - 1, eos_id) < 1 << 16 else 4
    path, arrow_schema = filesystem.qualify_path(spark, path), ddl_to_arrow_schema(
        SHARDS_SCHEMA
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, lengths = flatten_list_array(
            get_worker_encoder(vocabulary).encode(batch["text"])
        )
        return batch["doc_id"], np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            entry = _write_shard(
                path, id_bytes, map(encode_batch, chain([first_batch], batches))
            )
            yield pa.RecordBatch.from_pylist([entry], arrow_schema)

    # A text prefix spreads duplicate ids across partitions while keeping the range bounds small.
    sorted_docs = (
        docs.select(document_id(), sanitized_text().alias("text"))
        .repartitionByRange(
            get_shuffle_partitions(spark), "doc_id", left("text", lit(32))
        )
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = sorted_docs.mapInArrow(write_partition, SHARDS_SCHEMA).selectExpr(
        "*",
        "sum(n_docs) OVER (ORDER BY shard) - n_docs AS doc_base",
        "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS token_base",
    )
    manifest.write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def _write_shard(
    path: str, id_bytes: int, batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> dict:
    """Stream (document ids, token ids, lengths) batches to a new shard; return its manifest entry."""
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    entry = dict(
        shard=partition_id,
        name=name,
        id_bytes=id_bytes,
        n_docs=0,
        n_null_ids=0,
        n_tokens=0,
    )
    arrow_fs, shards_dir = _locate(f"{path}/shards")
    arrow_fs.create_dir(shards_dir)
    with (
        arrow_fs.open_output_stream(f"{shards_dir}/{name}.ids") as ids_file,
        arrow_fs.open_output_stream(f"{shards_dir}/{name}.offsets") as offsets_file,
        arrow_fs.open_output_stream(f"{shards_dir}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for doc_ids, ids, lengths in batches:
            ids_file.write(ids.astype(f"<u{id_bytes}"))
            offsets_file.write((entry["n_tokens"] + np.cumsum(lengths)).astype("<u8"))
            docs_file.write(np.asarray(doc_ids.fill_null(0), "<i8"))
            entry["n_docs"] += len(doc_ids)
            entry["n_null_ids"] += doc_ids.null_count
            entry["n_tokens"] += len(ids)
    return entry


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard; ``doc_base`` and ``token_base`` are totals over preceding shards."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a dataset as ``doc_id``, ``start`` (the global token offset) and ``token_ids``.

    Token ids are returned as an array or, if ``packed``, as little-endian int32 bytes. Each task
    holds one batch of token ids at a time, even if the filesystem doesn't support memory mapping.
    """
    prepare_workers(spark)
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    path, arrow_schema = filesystem.qualify_path(spark, path), ddl_to_arrow_schema(
        schema
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, starts, ids, lengths in _read_shard(path, entry):
                token_ids = (
                    _as_bytes(ids, lengths) if packed else to_list_array(ids, lengths)
                )
                yield pa.record_batch([doc_ids, starts, token_ids], schema=arrow_schema)

    shards = read_manifest(spark, path).repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    return shards.mapInArrow(read_partition, schema)


def _read_shard(
    path: str, entry: dict
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (document ids, start offsets, token ids, lengths) batches for one manifest entry."""
    offsets, raw_doc_ids = _read_shard_index(path, entry["name"])
    starts = entry["token_base"] + offsets.astype(np.int64)
    id_bytes = entry["id_bytes"]
    lengths = np.diff(starts)
    doc_ids = pa.array(
        raw_doc_ids, mask=np.arange(len(raw_doc_ids)) < entry["n_null_ids"]
    )
    with _open_input_file(path, f"{entry['name']}.ids") as file:
        for batch_slice in balanced_slices(4 * lengths, BATCH_BYTES):
            ids = np.frombuffer(
                file.read_buffer(id_bytes * int(lengths[batch_slice].sum())),
                f"<u{id_bytes}",
            )
            yield doc_ids[batch_slice], starts[batch_slice], ids.astype("<i4"), lengths[
                batch_slice
            ]


def _as_bytes(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [doc_tokens.tobytes() for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])]
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    eos_id: int = 2,
) -> DataFrame:
    """Round-trip all documents through token files; return their offsets, lengths and checksums."""
    path = scratch_path(spark, "tokens")
    write_token_files(load_documents(spark, data_dir), path, tokenizer, eos_id)
    filesystem.remove_at_exit(spark, path)
    return read_token_files(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )

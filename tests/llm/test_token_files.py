import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from lakeload.llm import token_files
from lakeload.llm.token_files import (
    open_shard,
    read_token_files,
    token_file_checksums,
    write_token_files,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    read_rows,
    with_clashing_columns,
)

TOKENIZER = "word_bpe_49k.json"


def test_files_contain_reference_token_ids_ordered_by_doc_id(spark, corpus_dir):
    docs = sorted(read_rows(corpus_dir), key=lambda doc: doc["doc_id"])
    expected, start = [], 0
    for doc, ids in zip(
        docs, reference_token_ids(TOKENIZER, [doc["text"] for doc in docs])
    ):
        checksum = zlib.crc32(np.array([*ids, 2], "<u4"))
        expected.append((doc["doc_id"], start, len(ids) + 1, checksum))
        start += len(ids) + 1
    assert_rows_equal(token_file_checksums(spark, corpus_dir), expected)


@pytest.mark.parametrize("end_id, kind", [(2, "<u2"), (70_000, "<u4")])
def test_shards_are_readable_with_numpy_memmap(spark, tmp_path, end_id, kind):
    path = f"{tmp_path}/with space"
    manifest = write_token_files(
        documents(spark, EDGE_CASE_TEXTS), path, TOKENIZER, end_id
    )
    expected = [
        [*ids, end_id] for ids in reference_token_ids(TOKENIZER, EDGE_CASE_TEXTS)
    ]
    shards = manifest.orderBy("shard").collect()
    all_token_ids = []
    for entry in shards:
        assert entry.token_base == len(all_token_ids)
        all_token_ids += np.memmap(
            f"{path}/shards/{entry.name}.ids", kind, "r"
        ).tolist()
        offsets = np.memmap(f"{path}/shards/{entry.name}.offsets", "<u8", "r")
        assert (len(offsets), offsets[0], offsets[-1]) == (
            entry.n_docs + 1,
            0,
            entry.n_tokens,
        )
        assert (
            open_shard(path, entry.name, entry.id_bytes)[0].tolist()
            == expected[entry.doc_base]
        )
    assert len(shards) > 1 and all_token_ids == sum(expected, [])


def test_writes_long_texts_duplicates_and_null_ids(spark, tmp_path, long_text):
    texts = ["b", "z", "a", "a", long_text]
    docs = with_clashing_columns(documents(spark, texts, doc_id=[0, None, 0, 0, 2**62]))
    write_token_files(docs, str(tmp_path), TOKENIZER, 2)
    [[b_id], [z_id], [a_id], line_ids] = reference_token_ids(
        TOKENIZER, ["b", "z", "a", long_text.splitlines()[0]]
    )
    result = read_token_files(spark, str(tmp_path)).orderBy("start")
    assert collect_rows(
        result.selectExpr("doc_id", "start", "token_ids[0]", "size(token_ids)")
    ) == [
        (None, 0, z_id, 2),
        (0, 2, a_id, 2),
        (0, 4, a_id, 2),
        (0, 6, b_id, 2),
        (2**62, 8, line_ids[0], 80 * len(line_ids) + 1),
    ]


def test_shard_is_read_in_batches_when_mmap_is_unavailable(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, ["word " * 999] * 400)
    entry = write_token_files(docs, str(tmp_path), TOKENIZER, 2).first().asDict()
    monkeypatch.setattr(
        token_files, "_locate", lambda path: (fs.LocalFileSystem(), path)
    )
    monkeypatch.setattr(token_files, "BATCH_BYTES", 8000)
    baseline_bytes = pa.total_allocated_bytes()
    token_count = 0
    for _, _, ids, _ in token_files._read_shard(str(tmp_path), entry):
        assert (
            pa.total_allocated_bytes() - baseline_bytes
            < entry["n_tokens"] * entry["id_bytes"] / 4
        )
        token_count += len(ids)
    assert token_count == entry["n_tokens"]


def test_orphaned_shards_are_ignored_and_existing_dataset_is_not_overwritten(
    spark, tmp_path
):
    docs = documents(spark, ["one", "two"])
    write_token_files(docs, str(tmp_path), TOKENIZER, 2)
    original_rows = collect_rows(read_token_files(spark, str(tmp_path)))
    for file in list(Path(tmp_path, "shards").iterdir()):
        shutil.copy(file, file.with_stem(f"{file.stem}0"))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), TOKENIZER, 2)
    assert_rows_equal(read_token_files(spark, str(tmp_path)), original_rows)

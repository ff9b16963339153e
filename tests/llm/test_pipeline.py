import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import corpus_pipeline
from lakeload.llm.byte_bpe import decode_ids
from lakeload.llm.corpus import load_documents
from lakeload.llm.secret_scan import MASK
from lakeload.workspace import materialize
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    read_rows,
    with_clashing_columns,
)

EXTERNAL_SESSION_SCRIPT = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
sys.path.insert(0, sys.argv[1])
from lakeload.llm.token_counts import count_tokens
print(count_tokens(spark.sql("SELECT 'a b' AS text"), "word_bpe_49k.json").toJSON().first())
"""


def test_stage_outputs_propagate_downstream(spark, prose_corpus):
    prose = read_rows(prose_corpus)
    original = next(doc["text"] for doc in prose if len(set(doc["text"].split())) > 300)
    # Fake credential, used only in this test.
    secret_text = (
        'The and of the token = "3f9a1c07be52d8846a0cf1e97b35d2c48e60a7f1" in that'
    )
    injected = {
        -1: None,
        -2: "12345 678",
        -3: secret_text,
        10**6: original,
        10**6 + 1: f"{original} more",
    }
    injected_docs = documents(
        spark, list(injected.values()), doc_id=injected, source=["src0"] * 5
    )
    docs, outputs = load_documents(spark, prose_corpus).unionByName(injected_docs), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, prose_corpus))
        assert docs.toArrow().schema == DOCUMENTS_SCHEMA
        outputs.append(Counter((row.doc_id, row.text) for row in docs.collect()))
        assert docs.where("n_chars != length(text)").isEmpty()
    identified, deduped, masked = (dict(output.keys()) for output in outputs[:3])

    assert identified.keys() == {doc["doc_id"] for doc in prose} | injected.keys() - {
        -1,
        -2,
    }
    assert max(deduped) < 10**6 and 0.8 * len(prose) < len(deduped) == len(
        set(deduped.values())
    )
    assert masked.keys() == deduped.keys() and masked[-3].count(MASK) == 1
    assert all(
        text == deduped[doc_id] or MASK in text for doc_id, text in masked.items()
    )
    assert outputs[3].keys() < outputs[2].keys() and set(outputs[3].values()) == {1, 2}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, prose_corpus)
    decoded = decode_ids(materialize(encoded)).where("decodes_to_text").collect()
    assert Counter((row.doc_id, row.decoded.decode()) for row in decoded) == outputs[3]


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, odd_corpus):
    edge_case_docs = load_documents(spark, odd_corpus)
    null_docs = documents(spark, [None], doc_id=[None], lang=[None], source=[None])
    docs = with_clashing_columns(edge_case_docs.union(edge_case_docs).union(null_docs))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(spark, docs, odd_corpus))
        assert output.dtypes == docs.dtypes and not output.isEmpty()
    encoded = corpus_pipeline.encode_documents(spark, docs, odd_corpus)
    assert encoded.where("decodes_to_text").count() == docs.count()


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_package_is_shipped_to_workers_when_not_installed(tmp_path, monkeypatch):
    monkeypatch.delenv("PYTHONPATH", raising=False)
    command = [
        sys.executable,
        "-c",
        EXTERNAL_SESSION_SCRIPT,
        Path(corpus_pipeline.__file__).parent,
    ]
    output = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=300
    )
    assert json.loads(output.stdout.splitlines()[-1]) == {"text": "a b", "n_tokens": 2}

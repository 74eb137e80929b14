"""End-to-end pipeline tests on a corpus with one injected case per stage. The toxic word is synthetic."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, apply_random_edits, random_words, text
from tillhouse.llm import queries

SCHEMA = (
    "doc_id long, text string, n_chars long, kept string, toxic string, n_words string"
)


def write_corpus(spark, output_dir, texts, labels=(), items=()):
    rows = [
        (doc_id, body, len(body or ""), "mine", "mine", "mine")
        for doc_id, body in texts
    ]
    tables = {
        "documents": create_documents_df(spark, rows, SCHEMA),
        "labels": create_documents_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_documents_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input as an Arrow table."""
    captured_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: captured_inputs.append(
            docs.toArrow()
        ) or stage(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_pipeline_applies_every_stage(spark, tmp_path, stage_inputs):
    passage = text(1000, 60)
    benchmark_text = text(1001, 20)
    clean_docs = {doc_id: text(doc_id, 80) for doc_id in range(40)} | {
        40: f"{text(40, 200)}\n{passage}",
        41: None,
        42: "",
    }
    toxic_docs = {doc_id: f"{text(doc_id, 80)} zxqw" for doc_id in range(100, 120)}
    injected_docs = {
        200: clean_docs[0],
        201: apply_random_edits(random_words(1, 80), 0, 1),
        202: f"{text(202, 200)}:{passage}",
        203: f"Quiz {benchmark_text}",
    }
    labels = [
        (doc_id, 1, int(doc_id in toxic_docs))
        for doc_id in [*range(30), *range(100, 115)]
    ]
    texts = [
        *(clean_docs | toxic_docs | injected_docs).items(),
        (2, clean_docs[2]),
        (None, "no id"),
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels, [(1, benchmark_text)])
    ).collect()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    decoded_docs = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    }
    assert decoded_docs == clean_docs | {
        41: "",
        202: f"{text(202, 200)}:",
        None: "no id",
    }
    assert len(pieces) == len(decoded_docs)
    assert [len(table) for table in stage_inputs] == [69, 49, 46, 46, 45]
    for table in stage_inputs:
        assert table.schema == stage_inputs[0].schema
        for row in table.to_pylist():
            assert row["n_chars"] == len(row["text"] or "")
            assert set(list(row.values())[3:]) == {"mine"}


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()

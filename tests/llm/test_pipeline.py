"""The whole pipeline on a small corpus made up for this test, and on an empty one."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tallyhouse.llm.tokens import encoder, vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus(spark, folder, docs, benchmark):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_effect_in_order(spark, tmp_path):
    story = " ".join(f"word{i} of the story" for i in range(60))
    item = " ".join(f"question{i} asks for answer{i}" for i in range(12))
    texts = [story, story + " again", f"Before it. {item} After it.", "Write to someone@example.org about the plan.", None, ""]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    pieces = corpus_pipeline.run(spark, _corpus(spark, tmp_path, docs, [(1, item)])).collect()
    found = {r["doc_id"] for r in pieces}
    assert {0, 3} <= found and not {1, 2} & found
    (private,) = [r for r in pieces if r["doc_id"] == 3]
    ids = encoder(vocabulary_path()).encode_document("Write to [PII] about the plan.")
    assert private["length"] == len(ids) + 1


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _corpus(spark, tmp_path, [], [])).count() == 0

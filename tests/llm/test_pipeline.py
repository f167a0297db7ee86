from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages(spark, documents, tmp_path, rng):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    text = lambda n: " ".join("".join(rng.choice("aeioustr") for _ in range(5)) for _ in range(n))
    item, passage, base = text(15), text(60), text(100)
    clean = [(i, text(40)) for i in range(100, 180)]
    # Made-up insult, which the labels mark as toxic.
    toxic = [(i, text(20) + " grumblex " + text(20)) for i in range(200, 260)]
    rows = clean + toxic + [(1, base), (2, base), (3, base + " end"), (4, text(30) + " " + item), (5, passage), (6, text(30) + passage), (7, None), (8, "")]
    documents(rows).drop("id", "count").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i, _ in clean + toxic], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {i for i, _ in clean} | {1, 5, 6, 7, 8}
    assert all(r.exact for r in out.values())
    assert passage not in out[6].text and len(out[6].text) >= 40
    assert {i: out[i].text for i, _ in clean} == dict(clean)


def test_cutting_keeps_odd_characters_and_columns(spark, documents, rng):
    passage = "".join(rng.choice("aeioustr é") for _ in range(80))
    rows = [(1, passage), (2, "a\ufffd " + passage), (2, "a\ufffd " + passage), (3, passage), (4, None), (5, "")]
    docs = documents(rows).withColumnsRenamed({"id": "spans", "count": "a"})
    out = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.spans, r.a) for r in out.collect() if r.doc_id < 4) == [
        (1, passage, "x", 1), (2, "a\ufffd ", "x", 1), (2, "a\ufffd ", "x", 1)]
    assert out.where("doc_id > 3").count() == 2


def test_empty_tables_pass(spark, documents, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    documents([]).drop("id", "count").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The corpus pipeline stage by stage.  All texts, keys and passages are made up for the test."""

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = ("doc_id long, text string, id string, kept string, row string, fp int, spans int, n_chars long, `a.b` string")
rng = random.Random(11)


def _prose(n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    passage = _prose(30)
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    twin, clean, secret = _prose(200), _prose(300), f"{_prose(50)} token = 0123456789abcdef0123456789 {_prose(50)}"
    texts = {1: clean, 2: twin, 3: twin + " end", 4: twin, 5: "too short", 6: None, 7: _prose(40) + f"\n{passage.upper()}\n" + _prose(40),
             8: secret, 9: "### $$$ " * 90, 10: _prose(30000)}
    rows = [(k, t, "i", "k", "r", 1, 2, len(t or ""), "ab") for k, t in texts.items()]
    rows += [rows[0], (None, _prose(60), *rows[0][2:]), (None, _prose(61), *rows[0][2:])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), texts


def test_each_stage_does_its_part(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = [{1, 2, 3, 4, 7, 8, 10, None}, {1, 2, 7, 8, 10, None}, {1, 2, 8, 10, None}, {1, 2, 8, 10, None}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, left, strict=False):
        docs = stage(spark, docs, path)
        rows = docs.collect()
        assert ({r.doc_id for r in rows}, docs.dtypes) == (ids, spark.read.parquet(f"{path}/documents.parquet").dtypes), name
        assert sum(r.doc_id is None for r in rows) == 2 and sum(r.doc_id == 1 for r in rows) == (2 if name == "quality rules" else 1)
    masked = {r.doc_id: r for r in rows}
    assert "[REDACTED]" in masked[8].text and "0123456789abcdef" not in masked[8].text
    assert masked[8].n_chars == len(masked[8].text)
    assert masked[1].text == texts[1] and masked[10].text == texts[10]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert {r.doc_id for r in pieces.collect()} == left[-1]


def test_run_covers_the_tables_and_empty_ones(spark, data_root, folder, tmp_path):
    result = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    whole = result.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"))
    assert whole.count() > 50 and whole.filter("n != doc_tokens").count() == 0
    empty = tmp_path / "empty"
    spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder[0]}/benchmark.parquet").limit(0).write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0

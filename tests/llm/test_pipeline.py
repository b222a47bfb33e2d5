"""The stages of the corpus pipeline, one after another, with odd rows made up for the test."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_clean_texts_and_decodes_them(spark, tiny_dir, tmp_path):
    documents = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).select("doc_id", "text", "lang", "source", "n_chars")
    benchmark = spark.read.parquet(os.path.join(tiny_dir, "benchmark.parquet"))
    passage = benchmark.orderBy("item_id").first()["text"]
    clean = "The harbour was quiet that morning, and the two sisters carried their baskets along the wall without a word."
    odd = [(900_001, clean, "en", "x", len(clean)), (900_002, clean, "en", "x", len(clean)), (900_003, None, None, None, None),
           (900_004, "", None, "x", 0), (900_005, passage, "en", "x", len(passage)), (900_003, None, None, None, None)]
    documents.unionByName(spark.createDataFrame(odd, documents.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found[900_001]["decoded"] == clean and len(found[900_001]["offsets"]) == len(found[900_001]["ids"]) + 1
    assert not {900_002, 900_005} & set(found)
    texts = {row["doc_id"]: row["text"] for row in documents.collect()}
    assert len(found) > len(texts) / 3
    assert all(set(row["decoded"].split("\n")) <= set(texts[i].split("\n")) for i, row in found.items() if i in texts and texts[i])


def test_pipeline_of_an_empty_table(spark, tiny_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""The whole way from documents to packed sequences, on small tables made up for the test."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_documents_become_sequences(spark, tmp_path):
    words = "river stone lamp garden window paper silver market bridge winter candle forest".split()
    text = lambda i: " ".join(words[(i * k + k * k) % 12] + str(i * k % 89) for k in range(1, 60))
    rows = [(i, text(i), "x") for i in range(1, 9)] + [(20, text(3), "x"), (21, None, None), (22, "", "x"), (23, text(5) * 300, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, start string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    items = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/benchmark.parquet")
    items.limit(0).write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {p.doc_id for p in pieces}
    assert found >= {1, 2, 4, 5, 6, 7, 8, 20, 23} and 3 not in found  # of equal texts the largest id stays
    assert len(found & {21, 22}) == 1

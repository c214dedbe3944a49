"""The corpus pipeline on documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
WORDS = [a + b for a in "ka lo mi nu pe ra so ti".split() for b in "bar den fil gos hum jat".split()]


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(0)
    prose = lambda: " ".join(rng.choice(WORDS) for _ in range(60)) + "."
    rows = [(k, prose(), "en", f"s{k % 3}", 0) for k in range(300)]
    rows += [(1000 + k, rows[k][1], "en", "s1", 0) for k in range(50)]  # copies
    rows += [(2000 + k, prose().upper().replace(" ", "!! "), "en", "s2", 0) for k in range(100)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "s0", 0)]
    labels = [(r[0], int(r[0] < 2000), 0) for r in rows if r[0] < 3000]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"] for r in docs.collect()} - {3000, 3001} == set(range(300))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r["doc_id"] for r in packed} <= {*range(300), 3000, 3001}

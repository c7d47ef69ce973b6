from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    last = corpus_pipeline.STAGES[-1][0]
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        assert name == last or kept.columns == docs.columns
        docs = kept.checkpoint()
        counts.append(docs.count())
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0

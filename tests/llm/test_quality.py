from __future__ import annotations

import numpy as np
import pyarrow as pa

from quaylake.llm import quality
from quaylake.llm.shingles import text_slices


def test_held_out_documents_are_predicted(spark, sf001):
    report = quality.text_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = report.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 30
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
    assert report.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_scores_follow_the_text_alone_and_cover_odd_texts(spark):
    good = "Invented words stand here in calm sentences, and each is new."
    bad = "BUY!!! *** NOW!!! *** "
    docs = spark.createDataFrame([(i, f"{good} {i}" if i % 2 else bad * (i + 1), i % 2) for i in range(60)], "doc_id long, text string, label int")
    model = quality.fit_neighbours(docs, docs)
    odd = [(None, good, "x"), (1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, bad * 9000, "x"), (4, bad * 9000, "x")]
    scored = spark.createDataFrame(odd, "doc_id long, text string, score string").withColumn("found", quality.scorer(spark, model)("text"))
    found = [r.found for r in scored.collect()]
    assert all(0 <= x <= 1 for x in found)
    assert found[0] > 0.9 and found[1] == found[2] and found[4] == found[5] < 0.1
    kept = quality.good_documents(scored, model)
    assert kept.columns == scored.columns
    assert [r.found for r in kept.collect()] == [x for x in found if x >= 0.3]
    assert quality.good_documents(scored.limit(0), model).count() == 0


def test_rows_of_a_slice_do_not_change_each_other():
    texts = ["Aa, b! c 12", "", "same same same same", "x", None, "é ü — ok."]
    together = np.concatenate([quality.term_weights(d, o) for _, d, o in text_slices(pa.array(texts))])
    alone = np.concatenate([quality.term_weights(d, o) for t in texts for _, d, o in text_slices(pa.array([t], pa.string()))])
    assert np.allclose(together, alone)


def test_without_anything_to_learn_from_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "Some invented text."), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    model = quality.fit_neighbours(docs, labels)
    assert [r[0] for r in docs.select(quality.scorer(spark, model)("text")).collect()] == [0.5, 0.5]
    assert quality.good_documents(docs.limit(0), quality.fit_neighbours(docs.limit(0), labels)).count() == 0

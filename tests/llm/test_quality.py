"""Quality scores: accuracy on labels that were held out, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from sessionlens.llm import quality


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rated = quality.quality_scores(spark, data_dir).join(spark.read.parquet(os.path.join(data_dir, "labels.parquet")), "doc_id")
    rows = rated.where("held_out").select("predicted", "quality", "score").collect()
    hit = np.array([r["predicted"] == r["quality"] for r in rows])
    good = np.array([r["quality"] == 1 for r in rows])
    print("held out", len(rows), "accuracy", hit.mean(), "good kept", hit[good].mean(), "bad found", hit[~good].mean())
    assert hit.mean() > 0.95 and hit[good].mean() > 0.97 and hit[~good].mean() > 0.8
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts_and_tables(spark):
    # Made-up texts, with labels of one kind only, of both, and none.
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "word " * 50000, None), (4, "a ### b", "c"), (None, "x", "d")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (4, None)], "doc_id long, quality int")
    made = quality.document_features(docs)
    for some in (labels, labels.where("quality = 1"), labels.limit(0)):
        model = quality.learn(made, some)
        assert quality.scores(made, model).where("score BETWEEN 0 AND 1").count() == 5
    assert quality.good_documents(docs, model).exceptAll(docs).count() == 0
    assert quality.good_documents(docs, model).count() == 5
    assert quality.document_features(docs.limit(0)).count() == 0


def test_features_of_a_text_do_not_depend_on_its_batch():
    texts = ["One TWO one", "", None, "x | y | z\nx x", "é" * 40]
    together = quality.text_features(pa.array(texts))
    assert np.allclose(together, np.concatenate([quality.text_features(pa.array([t], pa.string())) for t in texts]))

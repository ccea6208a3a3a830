"""Toxicity: pairs of terms that no sum of weights can tell, held-out labels and odd rows."""

from __future__ import annotations

import random

import numpy as np

from atlaspark.llm import toxicity


def test_pairs_are_learnt():
    """Invented: either of two words is harmless, both together are not."""
    r, rows = random.Random(1), []
    for _ in range(4000):
        words = [w for w in ("zorp", "blick") if r.random() < 0.5]
        rows.append((" ".join(words + r.choices("abcdefgh", k=5)), len(words) == 2))
    terms = toxicity.Terms()
    documents, labels = [terms.of(text) for text, _ in rows], np.array([y for _, y in rows], np.float32)
    model = toxicity.FactorizationMachine().fit(documents[:3000], labels[:3000])
    assert ((model.scores(documents[3000:]) >= 0.5) == (labels[3000:] == 1)).mean() > 0.98


def test_odd_rows_and_clashing_columns(spark):
    train = spark.createDataFrame([("you gronk", 1), ("good day", 0)] * 30 + [(None, 0), ("", 0), ("gronk", None)], "text string, toxic int")
    docs = spark.createDataFrame([(1, "GRONK!", 5), (None, None, 6), (3, "", 7), (3, "", 7), (4, "good " * 50_000, 8)], "doc_id long, text string, score int")
    got = toxicity.score(docs, toxicity.train(train)).collect()
    assert [r.doc_id for r in got] == [1, None, 3, 3, 4] and got[0].score > 0.7 > got[4].score and got[2].score == got[3].score
    assert toxicity.train(train.limit(0)) is None
    assert [r.score for r in toxicity.score(docs, None).collect()] == [0.0] * 5
    assert toxicity.score(docs.limit(0), None).count() == 0


def test_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    found = [r.toxic for r in rows if r.predicted]
    assert sum(found) >= 0.5 * sum(r.toxic for r in rows) and sum(found) >= 0.9 * len(found)

"""Byte dedup against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

from atlaspark.llm.repeated_bytes import deduplicated_bytes, drop_repeated_bytes


def expected(texts: list[str | None], window: int) -> list[tuple]:
    data = [(text or "").encode() for text in texts]
    times = Counter(x[k : k + window] for x in data for k in range(len(x) - window + 1))
    rows = []
    for x in data:
        gone = [False] * len(x)
        for k in range(len(x) - window + 1):
            if times[x[k : k + window]] > 1:
                gone[k : k + window] = [True] * window
        kept = bytes(byte for byte, out in zip(x, gone) if not out)
        rows.append((len(x), sum(gone), sum(b and not a for a, b in zip([False, *gone], gone)), kept))
    return rows


def test_same_bytes_as_a_comparison_of_all_windows(spark):
    """Made-up texts: passages at all distances from each other, near copies, equal bytes, exact copies, odd rows."""
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdefgh äß\n") for _ in range(n))
    passages = [text(n) for n in (60, 64, 65, 90, 200, 700)]
    texts = [None, "", "short", "z" * 3000, "ab" * 400, passages[5], passages[5], text(5000)]
    for _ in range(60):
        parts = [text(rng.randrange(120)) + rng.choice(passages)[rng.randrange(20) :] for _ in range(rng.randrange(1, 5))]
        texts.append("".join(parts) + text(rng.randrange(50)))
    near = list(passages[5])
    for k in range(0, 700, 97):
        near[k] = "#"
    texts.append("".join(near))
    rows = [(None if k % 9 == 5 else k // 2, text, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, first string").repartition(5)
    for window in (64, 101):
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(docs, window).collect()]
        assert Counter(got) == Counter((row[0], *want) for row, want in zip(rows, expected(texts, window)))
    assert drop_repeated_bytes(docs.limit(0)).collect() == []


def test_every_document_has_a_row(spark, odd):
    got = deduplicated_bytes(spark, odd)
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert Counter((r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()) == Counter(row[:3] for row in expected(texts, 400))


def test_texts_are_parsed_once(spark, odd):
    """What is left to do once the repeats are known reads each text once, to cut it."""
    plan = deduplicated_bytes(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1

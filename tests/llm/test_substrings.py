"""Passages against a count of all windows of all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from atlaspark.llm import substrings


def plain(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k : k + window]) for w in split for k in range(len(w) - window + 1))
    for words in split:
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] > 1 for j in range(window)}
        yield len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_matches_a_count_of_all_windows(spark, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        r = random.Random(8)
        passages = [" ".join(r.choices("abcdefghij", k=n)) for n in (34, 35, 36, 60, 200)]
        texts = [None, "", "x " * 34, "x " * 35, "y " * 36, "z " * 500, "ä b\x1cc " * 20]
        texts += ["\n".join(r.choices(passages, k=r.randint(0, 3)) + [" ".join(r.choices("abcdefghij", k=r.randint(1, 90)))]) for _ in range(70)]
        rows = list(enumerate(texts)) + [(None, texts[9]), (None, None), (20, texts[20]), (21, "other text " * 30)]
        got = substrings.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
        want = [(d, *x) for (d, _), x in zip(rows, plain([t for _, t in rows], 35))]
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert substrings.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

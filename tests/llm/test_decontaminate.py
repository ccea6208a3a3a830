"""Benchmark passages in documents against a comparison of all windows."""

from __future__ import annotations

import random

from atlaspark.llm import decontaminate


def test_passages_are_found_and_clean_documents_are_not(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefghijklmnop", k=5))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(k, prose(r.randint(18, 60))) for k in range(12)] + [(20, None), (21, ""), (22, "two words"), (None, prose(30))]
    changed = items[3][1].split()
    changed[-1] = "other"
    rows = [(k, f"{prose(50)} {items[k][1].upper()}\n{prose(9)}") for k in range(6)]
    rows += [(30, " ".join(changed)), (31, "\n".join(items[2][1].split())), (32, items[5][1] + " " + items[6][1] + " " + prose(20_000))]
    rows += [(40 + k, prose(200)) for k in range(20)] + [(70, " ".join(items[1][1].split()[:9])), (71, None), (72, ""), (None, items[0][1]), (3, prose(9))]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, item_id string")
    got = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((x.doc_id, x.item_id) for x in got) == [(k, k) for k in range(6)] + [(30, 3), (31, 2), (32, 5), (32, 6)]
    assert all(x.start == 50 and x.similarity == 1 for x in got if x.doc_id < 6)


def test_windows_at_the_least_similarity_are_found(spark):
    """One changed word in the middle of 40 leaves 31 of 41 shingles: a similarity of 0.756."""
    r = random.Random(8)
    texts = [["".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(40)] for _ in range(400)]
    docs = spark.createDataFrame([(k, " ".join([*t[:20], "other", *t[21:]])) for k, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in decontaminate.contaminated(docs, items).collect()} == {(k, k) for k in range(400)}


def test_items_with_a_shared_or_missing_id(spark):
    r = random.Random(9)
    first, second, third = (" ".join("".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(40)) for _ in range(3))
    docs = spark.createDataFrame([(1, first), (2, second), (3, third)], "doc_id long, text string")
    items = spark.createDataFrame([(0, first), (1, first), (0, second), (None, third)], "item_id long, text string")
    got = sorted((x.doc_id, str(x.item_id)) for x in decontaminate.contaminated(docs, items).collect())
    assert got == [(1, "0"), (1, "1"), (2, "0"), (3, "None")]


def test_near_copies_of_an_item_do_not_lower_its_similarity(spark):
    r = random.Random(9)
    item = ["".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(40)]
    docs = spark.createDataFrame([(1, " ".join([*item[:20], "other", *item[21:]]))], "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join([*item, *["end"] * k])) for k in range(3)], "item_id long, text string")
    assert (1, 0) in {(x.doc_id, x.item_id) for x in decontaminate.contaminated(docs, items).collect()}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontaminate.contaminated(docs, items).count() == 1
    assert decontaminate.contaminated(docs.limit(0), items).count() == decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_exact_passages_of_the_test_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    held = docs.alias("d").join(items.alias("i"), docs.text.contains(items.text)).select("d.doc_id", "i.item_id").collect()
    got = {(x.doc_id, x.item_id) for x in decontaminate.benchmark_passages(spark, sf001).collect()}
    assert held and {tuple(x) for x in held} <= got

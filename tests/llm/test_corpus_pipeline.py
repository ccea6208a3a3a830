"""The stages of the corpus pipeline, one after the other, on documents with known faults."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    """All words are invented."""
    r = random.Random(6)
    prose = lambda n: " ".join("".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(n))
    item, base = prose(40), prose(300).split()
    near = [*base[:150], "other", *base[151:]]
    clean = [(k, prose(120), "x", 7) for k in range(60)]
    toxic = [(100 + k, f"{prose(30)} gronk {prose(30)}", "x", 7) for k in range(20)]
    rows = clean + toxic + [(200, " ".join(base), "x", 7), (201, " ".join(near), "x", 7), (202, f"{prose(50)} {item}", "x", 7)]
    rows += [(203, clean[0][1], "x", 7), (204, None, None, None), (205, "", "x", 0), (None, prose(60), "x", 7)]
    rows += [(None, prose(70), "x", 7), (300, prose(80), "x", 7), (300, prose(90), "x", 7), (300, f"{prose(50)} {item}", "x", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(100 + k, 1) for k in range(20)] + [(k, 0) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    # each of these is shorter than a sequence and so in one piece; two share the id 300, two have none
    want = [*range(60), 200, 204, 205, 300, 300, None, None]
    assert sorted(map(str, (x.doc_id for x in got.collect()))) == sorted(map(str, want))


def test_columns_named_like_helpers_pass_through(spark):
    """The words are invented."""
    line = "dalo remi tusa " * 15
    rows = [(k, f"{line}\nend {k}", 7, "a", "b", "c") for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id long, _Text string, _key string, __text_key string")
    got = {r.doc_id: tuple(r)[1:] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {0: (f"{line}\nend 0", 7, "a", "b", "c"), 1: ("end 1", 7, "a", "b", "c")}

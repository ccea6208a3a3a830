"""Word statistics against a plain count; compression bands on invented text."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from atlaspark.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def prose(n, seed=1):
    """Invented words, each new, as prose hardly repeats itself."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(["ta", "re", "no", "li", "s", "em", "ou"], k=r.randint(1, 4))) for _ in range(n))


def test_statistics_match_a_plain_count(spark, odd):
    texts = [None, "", " \n\t", "a", "a a a a", "a b\x0bc d e\x1cf", "x\n\nx\n x\r\nx", "# * | ü€😀 <b>", prose(300), "spam and eggs " * 40, prose(30_000)]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "a")]
    rows += [tuple(r) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    got = quality.assess_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (tuple(r)[:7] for r in got))) == sorted(str((i, *plain(t))) for i, t in rows)
    assert not any(r.base_failed and r.kept for r in got)


def test_bands_reject_repetition_and_noise(spark):
    r = random.Random(2)
    noise = " ".join("".join(chr(r.randint(33, 0x2FF)) for _ in range(9)) for _ in range(900))
    numbered = " ".join(f"entry number {k} of the same list" for k in range(900))
    rows = [(0, prose(2000)), (1, noise), (2, numbered)]
    got = {x.doc_id: x for x in quality.assess_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].ratio for k in (2, 0, 1)] == sorted(x.ratio for x in got.values())
    assert not got[1].kept and not got[2].kept


def test_noise_at_the_end_of_a_text_is_seen(spark):
    r = random.Random(3)
    noise, text = "".join(chr(r.randint(33, 126)) for _ in range(2000)), prose(2000)
    text = text[: len(text) // quality.CHUNK_BYTES * quality.CHUNK_BYTES]
    rows = [(0, text), (1, f"{text}{noise}"), (2, f"{noise}{text}")]
    clean, end, start = (x.highest_chunk_ratio for x in sorted(quality.assess_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert end > clean + 0.2 and start > clean + 0.2


def test_labelled_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    got = quality.document_quality(spark, sf001).join(labels, "doc_id").filter("NOT base_failed").groupBy("quality").agg({"*": "count", "kept": "count"})
    kept = quality.document_quality(spark, sf001).join(labels, "doc_id").filter("NOT base_failed AND kept").groupBy("quality").count()
    total, kept = {r.quality: r["count(1)"] for r in got.collect()}, {r.quality: r["count"] for r in kept.collect()}
    assert kept[1] >= 0.98 * total[1] and kept.get(0, 0) <= 0.5 * total[0]

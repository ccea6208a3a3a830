"""Exact spans against Python's own patterns.  All addresses and numbers are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re

from atlaspark.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    spans, counts = [], []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        kept = []
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else None, "card": 14 <= len(number) <= 19 and luhn(number), "phone": 10 <= len(number) <= 15}
            if good[kind]:
                kept.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
        counts.append(len(kept))
        spans += kept
    return *counts, hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()


def test_exact_spans(spark, odd):
    texts = [None, "", "😀 a.b@c.de_x@y.org, q@@r.s 1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255", "card 4111 1111 1111 1111-4111111111111111 +49 (30) 123-456-78 +1.2 ", "a@b.c" * 30, "x" * 50_000]
    rows = list(enumerate(texts)) + [(None, "me@here.example"), (3, texts[3])]
    rows += [tuple(r) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    got = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(tuple(r)[:6]) for r in got) == sorted(str((d, *plain(t))) for d, t in rows)


def test_very_long_runs(spark):
    texts = ["7" * 100_000, "a@b" + ".c" * 100_000, "." * 100_000, "+1" + "(" * 100_000, "4 " * 100_000, "a at b" + " dot c" * 20_000, "x (at) y" + " (dot) z" * 20_000]
    found = pii.with_exact_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8))
    got = found.selectExpr("doc_id", "transform(email, x -> x.end)", "size(ip) + size(card) + size(phone)").collect()
    assert sorted(map(tuple, got)) == [(k, [200_003] if k == 1 else [], 0) for k in range(len(texts))]


def test_empty_table(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_personal_numbers_without_an_exact_pattern_are_selected(spark):
    """Neither the numbers nor the sentences are among the examples that the trees learn from."""
    personal = ["(555) 123-4567", "123-45-6789", "555-867-5309", "01 42 68 53 00", "DE44 5001 0517 5407 3249 31", "jo.doe [at] site [dot] net", "742 Evergreen Terrace", "Goethestraße 12"]
    rows = [(k, f"Yesterday 2019 {value} stood on a note at the door.", value) for k, value in enumerate(personal)]
    rows += [(20, "My passport, the new one, has C01234567 on it.", "C01234567"), (21, "Please pay to account 0532013000 today.", "0532013000")]
    others = ["The war of 1914 - 1918 was long.", "ISBN 978-3-16-148410-0 is out of print.", "On 2021-03-14 it rained.", "Pi is 3.14159265 or so.", "Order 0532013000 was sent.", 'key = "ab12345678cd"']
    rows += [(40 + k, text, None) for k, text in enumerate(others)]
    got = {x.doc_id: x.spans for x in pii.find_personal_data(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    for doc_id, text, value in rows:
        found = [text[int(s.split(":")[1]) : int(s.split(":")[2])] for s in got[doc_id].split(",") if s]
        assert value in found if value else not found, (text, found)

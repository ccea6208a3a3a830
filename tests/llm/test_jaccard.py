"""The similarity join against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import random

from atlaspark.llm import jaccard
from atlaspark.llm.components import components


def least_reachable(nodes, links):
    least, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    r = random.Random(2)
    links = [(r.randint(0, 300), r.randint(0, 300)) for _ in range(170)] + [(1000 + k, 1001 + k) for k in range(60)] + [(5000, 5000 + k) for k in range(1, 300)]
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(least_reachable(linked, [x for x in links if x[0] != x[1]]).items())


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT_DOCUMENTS", 3)
    r = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    line = " ".join(r.choices(words, k=13))  # a line that many documents share
    texts = []
    for _ in range(60):
        base = r.choices(words, k=r.choice([3, 6, 12, 30, 60, 90, 300]))
        if r.random() < 0.5:
            base += line.split()
        for _ in range(r.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "W1 w2", "w1 W2", line, line.upper(), "É é a b c d", "é é a b c d", "a " * 9000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[0])]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    sets = [plain_set(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = least_reachable(range(len(texts)), links)
    want = [(k, len(sets[k]), least[k]) for k in [*range(len(texts)), 3]] + [(None, len(sets[0]), None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_a_shared_passage_doesnt_pair_all_that_hold_it(spark, monkeypatch):
    """Made-up documents: most are 62 % alike by a passage that all have, each fifth has a near copy."""
    monkeypatch.setattr(jaccard, "FREQUENT_DOCUMENTS", 1000)  # the passage stays in the prefixes
    compared, linked = [], jaccard.linked
    monkeypatch.setattr(jaccard, "linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    r = random.Random(11)
    passage = [f"p{k}" for k in range(100)]
    texts = [" ".join(passage + [f"d{k}w{n}" for n in range(30)]) for k in range(60)]
    texts += [f"{text} {r.choice(passage)}" for text in texts[::5]]
    got = jaccard.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = [plain_set(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) == 12
    assert {x.doc_id: x.component_id for x in got} == least_reachable(range(len(texts)), links)
    assert compared[1] <= 2 * len(links)


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Line dedup against a brute-force search for repeated runs of lines."""

from __future__ import annotations

import random

from atlaspark.llm import lines


def brute(rows, min_words):
    """Text left of each (doc_id, text), by comparing all runs of lines with all earlier ones."""
    documents = sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0] or 0, lines.text_key(r[1])))
    found, gone, short = {}, {}, {}
    for key in documents:
        full = [(k, line) for k, line in enumerate(key[1].split("\n")) if line.split()]
        gone[key] = set()
        for start in range(len(full)):
            for end in range(start + 1, len(full) + 1):
                run = tuple(line for _, line in full[start:end])
                n_words = sum(len(line.split()) for line in run)
                if n_words >= lines.SHORT_WORDS:
                    short.setdefault(run, []).append((key, {k for k, _ in full[start:end]}))
                if n_words >= min_words:
                    if found.setdefault(run, (key, start)) != (key, start):
                        gone[key].update(k for k, _ in full[start:end])
    for places in short.values():
        if len({key for key, _ in places}) >= lines.MANY_DOCUMENTS:
            for key, at in places[1:]:
                gone[key] |= at
    return {key: "\n".join(line for k, line in enumerate(key[1].split("\n")) if k not in gone[key]) for key in documents}


def test_matches_brute_force(spark):
    r = random.Random(4)
    pool = ["a b c", "d", "e f", "g h i j k", "", "  ", "l m"]
    shared = ["one long line of its own " * 3, "a\nb\nc\nd\ne\nf g\nh"]
    rows = [(k, "\n".join(r.choices(pool, k=r.randint(0, 12)) + r.choices([*shared, f"only {k}"], k=2))) for k in range(90)]
    rows += [(None, "d\ne f\n" * 4), (None, rows[5][1]), rows[3], (200, None), (201, ""), (202, rows[8][1]), (203, rows[8][1]), (204, "g h i j k\n" * 30)]
    for min_words in (1, 6, 11):
        got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), min_words).collect()
        want = brute(rows, min_words) | {(200, None): None}
        assert sorted(map(str, ((x.doc_id, x.text) for x in got))) == sorted(str((d, want[d, t])) for d, t in rows)


def test_short_lines_of_many_documents_go(spark):
    rows = [(k, f"yes\nonly {k}\nall rights are reserved here\n{'a rare line of six words' if k < 2 else k}") for k in range(12)]
    got = {x.doc_id: x.text for x in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and got[1] == "yes\nonly 1\na rare line of six words"
    assert all(got[k] == f"yes\nonly {k}\n{k}" for k in range(2, 12))


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0

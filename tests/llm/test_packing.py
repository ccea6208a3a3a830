"""Packing: every token has one place, and plans are close to the least possible."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from atlaspark.llm import packing
from atlaspark.llm.tokens import PieceEncoder, vocabulary_path


def one_by_one(counts, size):
    """Sequences that best fit needs when each piece, longest first, looks through all of them."""
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


def test_plans_hold_every_piece():
    r = random.Random(1)
    for size in (8, 60, 1024):
        for n in (0, 1, 30, 3000):
            counts = Counter(r.randint(1, size) for _ in range(n))
            plan, held = packing.pack(counts, size), Counter()
            for times, lengths in plan:
                assert times > 0 and 0 < sum(lengths) <= size
                held.update({length: times * k for length, k in Counter(lengths).items()})
            assert held == counts
            assert sum(k for k, _ in plan) <= 1.01 * one_by_one(counts, size) + 1


def test_encoder_gives_the_ids_of_whole_texts():
    whole, encoder = Tokenizer.from_file(vocabulary_path()), PieceEncoder(vocabulary_path(), kept=30)
    r = random.Random(3)
    texts = ["a  b", "a 　b", " a", " ", "a b ", "x\n y", "q", "don't 12 ü€ 😀\n\nnew line", "  a b"]
    texts += ["one <|endoftext|> two", "a b<|endoftext|>c d", "<|endoftext|>"]
    texts += ["".join(r.choices(["ab", "c", " ", " ", "\n", "7", "'s", "é", " "], k=60)) for _ in range(100)]
    for text in texts * 2:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_are_packed_whole(spark):
    r = random.Random(5)
    texts = [None, "", "one", "word " * 3000] + ["".join(r.choices("abc def\n", k=r.randint(1, 5000))) for _ in range(120)]
    rows = list(enumerate(texts)) + [(None, "no id"), (7, texts[7])]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), vocabulary_path()).collect()
    encoder = PieceEncoder(vocabulary_path())
    want = Counter()
    for doc_id, text in rows:
        ids = np.append(encoder.encode(text), 2).astype("<u4")
        start, k = 0, 0
        while start < len(ids):
            length = (len(ids) - 1) % 1024 + 1 if k == 0 else 1024
            want[doc_id, k, start, length, zlib.crc32(ids[start : start + length].tobytes())] += 1
            start, k = start + length, k + 1
    assert Counter(tuple(x[:5]) for x in got) == want
    places = defaultdict(list)
    for x in got:
        places[x.sequence_id].append((x.offset, x.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary_path()).count() == 0

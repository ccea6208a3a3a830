"""The range coder and token files: exact round trips, damage and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from atlaspark.llm import range_coder, token_files
from atlaspark.llm.tokens import vocabulary_path


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(0, 65535), max_size=300), st.integers(1, 70))
def test_any_ids_come_back(ids, block_ids):
    ids = np.array(ids, np.uint32)
    assert (range_coder.decode(range_coder.encode(ids, block_ids)) == ids).all()


def test_repetition_is_small_and_damage_is_seen():
    ids = np.tile(np.array([5, 70, 900, 40_000, 65_535], np.uint32), 4000)
    data = range_coder.encode(ids)
    assert (range_coder.decode(data) == ids).all() and len(data) < len(ids) / 4
    damaged = bytearray(data)  # made up: one changed byte
    damaged[len(data) // 2] ^= 4
    with pytest.raises(ValueError):
        range_coder.decode(bytes(damaged))
    with pytest.raises(ValueError):
        range_coder.encode(np.array([65_536], np.uint32))


def test_files_hold_every_document_in_order(spark, scratch):
    r = random.Random(3)
    texts = [None, "", "one", "word " * 3000] + ["".join(r.choices("abc def\n", k=r.randint(1, 900))) for _ in range(200)]
    rows = [(3 * k, text) for k, text in enumerate(texts)] + [(None, "no id"), (9, texts[3])]
    r.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/t", vocabulary_path(), file_ids=3000)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect(), key=lambda x: x.start)
    whole, start = Tokenizer.from_file(vocabulary_path()), 0
    for x, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (x.doc_id, x.start, x.n_tokens, x.ids_crc32, bytes(x.ids)) == (doc_id, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += x.n_tokens


def test_empty_table(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", vocabulary_path())
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0

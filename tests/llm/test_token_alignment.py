"""Token alignment against a comparison of all token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from atlaspark.llm.token_alignment import PIECES, alignment_report
from atlaspark.llm.tokens import vocabulary_path


def expected(texts: list[str | None]) -> list[tuple]:
    path = vocabulary_path()
    a, b = Tokenizer.from_file(path), SentencePieceProcessor(model_file=os.path.join(os.path.dirname(path), PIECES))
    a.encode_special_tokens = True
    byte_of = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0]: c for c in range(128)}
    documents = []
    for text in texts:
        encoded, links, groups = a.encode(f" {text}", add_special_tokens=False) if text else None, [], []
        ids_b = b.encode(text) if text else []
        # made-up texts hold no character that A splits, except in those that B can't give back
        bytes_a = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else None for t in encoded.tokens] if text else []
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, b.id_to_piece(k)) for k in ids_b)]
        if not text or None in bytes_a or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            documents.append((0, 0, [], []))
            continue
        ends = [[sum(map(len, parts[: k + 1])) for k in range(len(parts))] for parts in (bytes_a, bytes_b)]
        last = 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            sides = [[i for i, e in zip(ids, own) if last < e <= end] for ids, own in zip((encoded.ids, ids_b), ends)]
            links.append((sides[0][-1], sides[1][-1]))
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            last = end
        documents.append((len(encoded.ids), len(ids_b), links, groups))
    counts = Counter(link for _, _, links, _ in documents for link in links)
    highest = {}
    for (_, of_b), n in counts.items():
        highest[of_b] = max(n, highest.get(of_b, 0))
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, links, groups in documents
    ]


def test_same_groups_as_a_comparison_of_all_ends(spark):
    """Made-up texts, some with strings of special tokens, runs of white space or characters that get lost."""
    texts = [
        None, "", " ", "word", "Tokenization differs between unusual tokenizers, doesn't it?", "  two  spaces \n\n and\ttabs ", "<|endoftext|> and </s> are text <s>",
        "a ▁ mark", "the same words, the same words", "the same words, the same words", "http://example.org/a_b?c=12345&d=0.5", "x" * 300, "supercalifragilistic " * 400,
    ]
    docs = spark.createDataFrame([(None if k == 4 else k, text, "x") for k, text in enumerate(texts)], "doc_id int, text string, groups string").repartition(3)
    path = vocabulary_path()
    got = alignment_report(docs, path, os.path.join(os.path.dirname(path), PIECES))
    assert Counter(map(tuple, got.collect())) == Counter((None if k == 4 else k, *row) for k, row in enumerate(expected(texts)))
    assert alignment_report(docs.limit(0), path, os.path.join(os.path.dirname(path), PIECES)).collect() == []

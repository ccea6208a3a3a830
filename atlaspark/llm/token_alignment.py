"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers encode a whole text.  Where a token of each ends at the same byte
and both next tokens start with a space, the text is cut: what lies between two
such anchors is a window, mostly a word.  Inside a window, each further common end
closes a group of tokens, and the two tokens that end a group are linked.  The
same windows return all the time, so the alignment of a window is remembered by
its token ids.

Links are then counted over the whole corpus.  The counts tell the usual partner
of a token from accidents of the cut.  Of two linked tokens one ends with the
bytes of the other, so there are at most as many different pairs as the tokens of
both vocabularies have bytes, about half a million; this table is held by every
task.

Defined results: a missing or empty text has no tokens, nor has one whose tokens
of either kind don't give back a space and the text; repeated rows count and are
returned separately; an empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.llm.tokens import BYTE_CHARACTERS, PieceEncoder, WordMemory, vocabulary_path
from atlaspark.session import new_work_dir

PIECES = "piece_bpe_32k.model"
SPACE_MARK = "▁"
KEPT_WINDOWS = 150_000
MARKS = ",|;\n"  # after a token, A's last and B's last one of a group, and the last one of a window

ALIGNED = "doc_id long, n_a long, n_b long, groups string, pairs array<long>, times array<long>"


class Vocabulary:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = tokens
        self.length = np.array([len(token) for token in tokens])
        self.spaced = np.array([token.startswith(b" ") for token in tokens])

    def gives(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())) == data


class Aligner:
    """Aligns the tokens of a byte-level vocabulary file (A) and a sentencepiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = PieceEncoder(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.tokenizer.encode_special_tokens = True  # their strings are plain text
        byte_of = {chr(BYTE_CHARACTERS.get(byte, byte)): byte for byte in range(256)}
        spelled = lambda token: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.tokens_a = Vocabulary([spelled(self.a.tokenizer.id_to_token(k)) for k in range(self.a.tokenizer.get_vocab_size())])
        pieces = [(k, self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.tokens_b = Vocabulary([bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace(SPACE_MARK, " ").encode() for k, piece in pieces])
        self.words_b = WordMemory(self.b.encode, self.tokens_b.spaced)
        self.windows: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}
        # ids as text, each followed by every mark that may come next
        self.size = max(len(self.tokens_a.bytes), len(self.tokens_b.bytes))
        self.written = [f"{token}{mark}" for mark in MARKS for token in range(self.size)]

    def encode_b(self, text: str) -> np.ndarray:
        """B's ids of a text.  Its pieces hold spaces at their start only, so words are looked up one by one."""
        words = text.split(" ")
        ids = None if "" in words or SPACE_MARK in text else self.words_b.ids(words)
        return np.array(self.b.encode(text), np.uint32) if ids is None else np.frombuffer(ids, np.uint32)

    def shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of each kind come before each common end."""
        ends_a, ends_b = np.cumsum(self.tokens_a.length[a]), np.cumsum(self.tokens_b.length[b])
        at = np.searchsorted(ends_b, ends_a)
        shared = ends_b[at] == ends_a
        return np.flatnonzero(shared) + 1, at[shared] + 1

    def new_windows(self, keys: list[tuple[bytes, bytes]]) -> list[tuple[str, bytes]]:
        """The groups of each window as text, and its links.  Windows end together, so they are aligned as one text."""
        a, b = (np.frombuffer(b"".join(ids), np.uint32) for ids in zip(*keys))
        ends_a, ends_b = self.shared_ends(a, b)
        last = np.searchsorted(ends_b, np.cumsum([len(ids) // 4 for _, ids in keys]))  # groups that end a window
        size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        # each group lists A's tokens, then B's
        place_a = np.arange(len(a)) + np.repeat(ends_b - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(ends_a, size_b)
        listed = np.empty(len(a) + len(b), np.int64)
        listed[place_a], listed[place_b] = a, b
        listed[place_a[ends_a - 1]] += self.size
        listed[place_b[ends_b - 1]] += 2 * self.size
        listed[place_b[ends_b[last] - 1]] += self.size
        groups = "".join(map(self.written.__getitem__, listed.tolist())).split("\n")
        links = (a[ends_a - 1].astype(np.int64) << 32 | b[ends_b - 1]).tobytes()
        cuts = [0, *(8 * last + 8).tolist()]
        return list(zip(groups, map(links.__getitem__, map(slice, cuts, cuts[1:]))))

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Numbers of tokens, groups and links of a text."""
        nothing = 0, 0, "", np.empty(0, np.int64)
        if not text:
            return nothing
        a, b, data = self.a.encode(f" {text}"), self.encode_b(text), f" {text}".encode("utf-8", "surrogatepass")
        if not (self.tokens_a.gives(a, data) and self.tokens_b.gives(b, data)):
            return nothing
        ends_a, ends_b = self.shared_ends(a, b)
        anchors = np.append(self.tokens_a.spaced[a[ends_a[:-1]]] & self.tokens_b.spaced[b[ends_b[:-1]]], True)
        cuts_a, cuts_b = ([0, *(4 * ends[anchors]).tolist()] for ends in (ends_a, ends_b))
        ids_a, ids_b = a.tobytes(), b.tobytes()
        keys = list(zip(map(ids_a.__getitem__, map(slice, cuts_a, cuts_a[1:])), map(ids_b.__getitem__, map(slice, cuts_b, cuts_b[1:]))))
        found = list(map(self.windows.get, keys))
        if None in found:
            new = list(dict.fromkeys(key for key, window in zip(keys, found) if window is None))
            met = dict(zip(new, self.new_windows(new)))
            self.windows.update(islice(met.items(), max(0, KEPT_WINDOWS - len(self.windows))))  # the frequent ones come early
            found = [met[key] if window is None else window for key, window in zip(keys, found)]
        groups, links = zip(*found)
        return len(a), len(b), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """The one aligner of a Python worker, which keeps it from task to task."""
    return Aligner(path_a, path_b)


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rows of ``ALIGNED`` for rows of (doc_id, text).

    ``groups`` lists the ids of A and B in each group as ``a1,a2|b1;a3|b2,b3``; ``pairs`` has
    the different links of a text, A's id in the upper and B's in the lower 32 bits, and
    ``times`` how often each occurs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = aligner(path_a, path_b)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # the groups take more room than the texts
                part, rows = batch.slice(start, 500), []
                for text in part.column("text").to_pylist():
                    n_a, n_b, groups, links = pair.align(text)
                    rows.append((n_a, n_b, groups, *np.unique(links, return_counts=True)))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_a", "n_b", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how often two tokens are linked, and whether B's token has no link that is more frequent."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("n") == highest)


def rated(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each document ``n_links``, ``n_best`` and ``count_sum``, the sum of its links' counts."""
    table = counts.orderBy("pair").toArrow()  # no larger than the vocabularies allow
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(name).to_numpy() for name in ("pair", "n", "best")])
    others = [name for name in aligned.columns if name not in ("pairs", "times")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            links, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pair, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            totals = (np.diff(np.concatenate([[0], np.cumsum(values)])[ends]) for values in (times, times * best[at], times * n[at]))
            columns = [*(batch.column(name) for name in others), *(pa.array(total.astype(np.int64)) for total in totals)]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "n_links", "n_best", "count_sum"])

    kinds = ", ".join(f"{name} {aligned.schema[name].dataType.simpleString()}" for name in others)
    return aligned.mapInArrow(rate, f"{kinds}, n_links long, n_best long, count_sum long")


def alignment_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """For each document the numbers of tokens, groups and links, how usual the links are, and a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))) + 1)
    folder = new_work_dir(docs.sparkSession, "aligned")
    aligned = align_documents(docs, path_a, path_b)
    aligned.select("doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), digest.alias("groups_sha256"), "pairs", "times").write.parquet(folder)
    saved = docs.sparkSession.read.parquet(folder)
    result = rated(saved, pair_counts(saved))
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = vocabulary_path()
    return alignment_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, os.path.join(os.path.dirname(path), PIECES))

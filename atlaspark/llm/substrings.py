"""Substring dedup: suffix trees below variable-length prefixes find repeated passages.

A passage of ``window`` words repeats if two suffixes of the corpus share their
first ``window`` words, that is, if both are below one internal node of that
depth in a suffix tree.  The tree is built in parts: suffixes with a common
prefix are in one part, and the prefixes have no fixed length.  The prefix of a
suffix ends with the run of ``ANCHOR_WORDS`` words that has the least
fingerprint within its window.  Neighbouring suffixes mostly end at the same
run, so they travel together as one row, and parts stay small, because most
runs of words are rare.

Below a prefix only the nodes at the depth of the window matter; they are told
apart by fingerprints of the window.  A part is read as a stream, of which just
one suffix for each node is kept, so a passage with any number of copies needs
no more memory than one with two.

Defined results: a missing text has no words; rows that are equal are copies of
each other; rows with an equal doc_id are documents of their own; an empty table
stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.words import MULTIPLIER, WordHashes, mixed, rolling, split_words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
NODE_BYTES = 6  # of a window's fingerprint, which is only compared below one prefix

SUFFIXES = "prefix long, doc_id long, text_key int, start int, nodes binary"
RUNS = "doc_id long, text_key int, first int, last int"


def suffix_rows(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix and start of each run of suffixes with a common prefix end, and the nodes of all suffixes."""
    width = min(ANCHOR_WORDS, window)
    runs, nodes = mixed(rolling(words, width)), rolling(words, window)
    end = np.arange(len(nodes)) + sliding_window_view(runs, window - width + 1).argmin(axis=1)
    start = np.flatnonzero(np.diff(end, prepend=-1))
    return runs[end[start]], start, nodes


def suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Rows of ``SUFFIXES`` for rows of (doc_id, text_key, text)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            prefixes, starts, sizes, nodes, rows = [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                words = split_words(text)
                if len(words) >= window:
                    with np.errstate(over="ignore"):
                        prefix, start, node = suffix_rows(hashes.of(words), window)
                    prefixes.append(prefix)
                    starts.append(start)
                    sizes.append(np.diff(start, append=len(node)))
                    nodes.append(node)
                    rows.append(np.full(len(start), k))
            if not rows:
                continue
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) * NODE_BYTES
            data = np.ascontiguousarray(np.concatenate(nodes).view(np.uint8).reshape(-1, 8)[:, :NODE_BYTES])
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(prefixes).view(np.int64)),
                    batch.column("doc_id").take(at),
                    batch.column("text_key").take(at),
                    pa.array(np.concatenate(starts).astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]),
                ],
                names=["prefix", "doc_id", "text_key", "start", "nodes"],
            )

    return docs.select("doc_id", "text_key", "text").mapInArrow(split, SUFFIXES)


class Part:
    """The suffixes read so far below the latest prefix: one of each node."""

    def __init__(self):
        self.prefix, self.kept = None, None

    def repeated(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Runs of suffixes below a node with more than one; rows come ordered by prefix."""
        nodes = batch.column("nodes")
        offsets = np.frombuffer(nodes.buffers()[1], np.int32, len(nodes) + 1, nodes.offset * 4)
        data = np.frombuffer(nodes.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, NODE_BYTES)
        size = np.diff(offsets) // NODE_BYTES
        row = np.repeat(np.arange(len(nodes)), size)
        node = np.zeros((len(data), 8), np.uint8)
        node[:, :NODE_BYTES] = data
        prefix = batch.column("prefix").to_numpy().view(np.uint64)
        doc_id = batch.column("doc_id")
        missing = doc_id.is_null().to_numpy(zero_copy_only=False)
        columns = {
            "key": mixed(prefix[row] * MULTIPLIER + node.view(np.uint64).ravel()),
            "doc_id": doc_id.fill_null(0).to_numpy()[row],
            "missing": missing[row],
            "text_key": batch.column("text_key").to_numpy()[row],
            "start": batch.column("start").to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size),
            "told": np.zeros(len(row), bool),
        }
        last = prefix[row] == prefix[-1]
        if self.kept is not None and self.prefix == prefix[0]:
            columns = {name: np.concatenate([self.kept[name], values]) for name, values in columns.items()}
            last = np.concatenate([np.full(len(columns["key"]) - len(last), self.prefix == prefix[-1]), last])
        _, first, at, n = np.unique(columns["key"], return_index=True, return_inverse=True, return_counts=True)
        found = (n[at] > 1) & ~columns["told"]
        columns["told"] |= n[at] > 1
        first = first[last[first]]
        self.prefix, self.kept = prefix[-1], {name: values[first] for name, values in columns.items()}
        doc_id, missing, text_key, start = (columns[name][found] for name in ("doc_id", "missing", "text_key", "start"))
        order = np.lexsort((start, text_key, doc_id, missing))
        doc_id, missing, text_key, start = (values[order] for values in (doc_id, missing, text_key, start))
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(start) > 1) | (np.diff(start) < 0) | (np.diff(text_key) != 0) | (np.diff(doc_id) != 0) | (missing[1:] != missing[:-1])
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(start))[: len(first)] - 1
        ids = pa.array(doc_id[first], pa.int64(), mask=missing[first])
        others = (pa.array(x.astype(np.int32)) for x in (text_key[first], start[first], start[end]))
        return pa.RecordBatch.from_arrays([ids, *others], names=["doc_id", "text_key", "first", "last"])


def repeated_runs(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows of ``RUNS``: suffixes first to last of a document start passages that also start elsewhere."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = Part()
        for batch in batches:
            if batch.num_rows:
                with np.errstate(over="ignore"):
                    yield part.repeated(batch)

    return suffixes(docs, window).repartition("prefix").sortWithinPartitions("prefix").mapInArrow(read, RUNS)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for each row of (doc_id, text); the words left are joined by one space."""
    docs = docs.select("doc_id", F.hash("text").alias("text_key"), "text")
    runs = repeated_runs(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    runs = runs.withColumnsRenamed({"doc_id": "run_id", "text_key": "run_key"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, last in zip(*(batch.column(name).to_pylist() for name in ("text", "first", "last"))):
                words = split_words(text)
                kept = words
                if first:
                    covered = np.zeros(len(words) + 1, np.int64)
                    np.add.at(covered, first, 1)
                    np.add.at(covered, np.array(last) + window, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            if rows:
                columns = (pa.array(column) for column in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "text"])

    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key"))
    joined = docs.join(runs, same, "left").select("doc_id", "text", "first", "last")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that also stand elsewhere."""
    kept = drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Packing of token sequences: best fit over a linear grouping of the lengths.

Only how many pieces have each length decides the packing, and lengths end at
the sequence size, so the plan is made from a table of at most that many rows,
whatever the number of documents:

1. Large lengths are sorted and cut into groups of equal numbers of pieces;
   within a group every length counts as its greatest.
2. For these few sizes the fullest configuration is searched and used as often
   as the counts allow, again and again.
3. The actual pieces take the places of the rounded ones, which leaves gaps.
4. Small pieces, longest first, go to the place that they fill best.

The plan says which slots each length has, as ranges of equal sequences.  The
pieces of a length are numbered across the cluster and take those slots.

Defined results: a missing or empty text is a document of its end token alone;
rows with an equal doc_id are documents of their own; an empty table packs into
nothing.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.llm.tokens import encoder, vocabulary_path
from atlaspark.session import new_work_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
# Plans are made with so many groups and, as small lengths, those up to the
# sequence size divided by this; the plan with the fewest sequences counts.
SETTINGS = tuple((groups, share) for share in (2, 3, 4, 8) for groups in (32, 128, 512))

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first."""
    first = (len(ids) - 1) % size + 1
    return [(0, first), *((k, size) for k in range(first, len(ids), size))]


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document of (doc_id, text), numbered within each task and length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, task, used = encoder(vocabulary).encode, TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                for k, (start, length) in enumerate(cut(ids, size)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[start : start + length]), task, int(used[length])))
                    used[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def grouped_sizes(counts: dict[int, int], groups: int) -> dict[int, list[int]]:
    """Lengths by the greatest of their group; groups hold about equal numbers of pieces."""
    total, seen, found = sum(counts.values()), 0, defaultdict(list)
    for length in sorted(counts):
        found[seen * groups // total].append(length)
        seen += counts[length]
    return {lengths[-1]: lengths for lengths in found.values()}


def fullest(left: dict[int, int], size: int) -> list[int]:
    """Sizes with pieces left that fill a sequence best, begun with the largest one.

    Sums that can be reached are kept with the last size added, so each is found
    once; the counts bound how often a size is used.
    """
    largest = max(left)
    reached: dict[int, tuple[int, ...]] = {largest: (largest,)}
    for length in sorted((x for x in left if x <= size - largest), reverse=True):
        for total in sorted(reached):
            parts = reached[total]
            room = left[length] - parts.count(length)
            while room > 0 and (total := total + length) <= size and total not in reached:
                parts = (*parts, length)
                reached[total] = parts
                room -= 1
        if size in reached:
            break
    return list(reached[max(reached)])


def pack(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences hold which lengths, for ``counts`` of pieces by length.

    Each entry is a number of sequences and the lengths in every one of them.
    """
    plans = (pack_grouped(counts, size, groups, share) for groups, share in SETTINGS)
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def pack_grouped(counts: dict[int, int], size: int, groups: int, small_share: int) -> list[tuple[int, tuple[int, ...]]]:
    """The plan of :func:`pack` for one number of groups and one limit of small lengths."""
    small = {x: n for x, n in counts.items() if x <= size // small_share}
    large = {x: n for x, n in counts.items() if x > size // small_share}
    packed: dict[tuple[int, ...], int] = defaultdict(int)
    members = grouped_sizes(large, groups) if large else {}
    left = {top: sum(large[x] for x in lengths) for top, lengths in members.items()}
    actual = {top: [[x, large[x]] for x in lengths] for top, lengths in members.items()}
    while left:
        sizes = fullest(left, size)
        times = min(left[x] // sizes.count(x) for x in set(sizes))
        for x in set(sizes):
            left[x] -= times * sizes.count(x)
            if not left[x]:
                del left[x]
        while times:  # the longest actual pieces of each group first, in runs of equal sequences
            lengths, run = [], times
            for x in set(sizes):
                run = min(run, max(1, actual[x][-1][1] // sizes.count(x)))
            for x in sizes:
                lengths.append(actual[x][-1][0])
                actual[x][-1][1] -= run
                if not actual[x][-1][1]:
                    actual[x].pop()
            packed[tuple(lengths)] += run
            times -= run
    return fill(packed, small, size)


def fill(packed: dict[tuple[int, ...], int], small: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put small pieces, longest first, where the least room is left over."""
    by_room: dict[int, list[list]] = defaultdict(list)
    for lengths, n in packed.items():
        by_room[size - sum(lengths)].append([n, lengths])
    rooms = sorted(by_room)
    for length in sorted(small, reverse=True):
        n = small[length]
        while n:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                by_room[size].append([-(-n // (size // length)), ()])
                rooms.append(size)
            room = rooms[k]
            entry = by_room[room][-1]
            each = min(room // length, n)
            times = min(entry[0], n // each)
            entry[0] -= times
            if not entry[0]:
                by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[k]
            rest = room - each * length
            if rest not in by_room or not by_room[rest]:
                at = bisect_left(rooms, rest)
                if at == len(rooms) or rooms[at] != rest:
                    rooms.insert(at, rest)
            by_room[rest].append([times, (*entry[1], *[length] * each)])
            n -= times * each
    return [(n, lengths) for entries in by_room.values() for n, lengths in entries if lengths]


def slots(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first number, last number + 1, first sequence, offset) for each slot of the plan."""
    rows, sequence, used = [], 0, defaultdict(int)
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    token_pieces(docs, vocabulary, end_id, size).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    # the number of a piece: those of its length in earlier tasks, and its place in its own
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.select(
        "length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before")
    )
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``size`` rows
    table = slots(pack(counts, size))
    starts: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for length, first, _, sequence, offset in table:
        starts[length].append((first, sequence, offset))
    plan = {length: np.array(rows, np.int64) for length, rows in starts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(name).to_numpy() for name in ("length", "number"))
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(at):
                    rows = plan[int(lengths[at[0]])]
                    slot = np.searchsorted(rows[:, 0], numbers[at], side="right") - 1
                    sequence[at] = rows[slot, 1] + numbers[at] - rows[slot, 0]
                    offset[at] = rows[slot, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("before") + F.col("place"))
    return numbered.select(*names[:5], "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_path())

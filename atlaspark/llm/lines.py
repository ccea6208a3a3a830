"""Line dedup: a suffix array over line ids finds repeated runs of lines.

Every line with a word is an id, and the documents, one after the other by
doc_id, are one long sequence of ids with gaps between them.  Prefix doubling
ranks the suffixes of that sequence: after k rounds the ranks order them by
their first 2^k lines, and suffixes of equal rank form an interval of the
suffix array with a common prefix of that length.  A suffix that is alone in
its interval repeats no further and leaves the work.

A run of lines of any length is named by the ranks of two stretches of 2^k
lines that cover it, its first and its last ones.  Equal names are copies of the
run; the first copy stays, later ones are deleted.  It is enough to look at
blocks: the shortest runs from, or up to, any line that hold ``min_words``
words.  Together they cover every longer run that repeats.

Shorter runs count as repeated only if they recur in many documents: blocks of
``SHORT_WORDS`` words go if at least ``MANY_DOCUMENTS`` documents hold them.  Runs
with fewer words than that can be alike by chance and stay.

Defined results: lines without a word belong to no run and stay; a missing text
stays missing; rows that agree in doc_id and text count as one document and get
the same result; documents without an id come first; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from atlaspark.llm.ordering import numbered
from atlaspark.session import new_work_dir

MIN_WORDS = 40
SHORT_WORDS, MANY_DOCUMENTS = 5, 10


def line_words(text: str) -> tuple[list[bytes], np.ndarray]:
    """The lines of a text and the number of words of each."""
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    return lines, np.array([len(line.split()) for line in lines])


def blocks(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the shortest runs with ``min_words`` words from and up to each line."""
    ends = np.concatenate([[0], np.cumsum(words)])
    start = np.arange(len(words))
    forward = np.searchsorted(ends, ends[:-1] + min_words)  # the line after the run from each start
    backward = np.searchsorted(ends, ends[1:] - min_words, side="right") - 1  # the start of the run up to each line
    some, up_to = forward <= len(words), ends[1:] >= min_words
    starts = np.concatenate([start[some], backward[up_to]])
    found = np.unique(np.stack([starts, np.concatenate([forward[some], start[up_to] + 1]) - starts]), axis=1)
    return found[0], found[1]


def line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """For each document the ids of its lines with a word, and its blocks.

    ``counts`` is -1 for a block of ``min_words`` words; for a short one it is 1 where
    the document has it first and 0 after that, so that the sum counts documents.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text:
                    lines, words = line_words(text)
                    ids = np.array([xxhash.xxh3_64_intdigest(line) for line, n in zip(lines, words) if n], np.uint64)
                    long, short = (blocks(words[words > 0], n) for n in (min_words, SHORT_WORDS))
                    start, length = np.concatenate([long, short], axis=1)
                    if len(start):
                        seen, counts = set(), [-1] * len(long[0])
                        for at, n in zip(*short):
                            run = ids[at : at + n].tobytes()
                            counts.append(int(run not in seen))
                            seen.add(run)
                        rows.append((doc_id, text_key(text), ids.view(np.int64), len(ids) + max(min_words, SHORT_WORDS), start, length, counts))
            if rows:
                types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, text_key long, ids array<long>, room long, starts array<long>, lengths array<long>, counts array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def text_key(text: str | None) -> int:
    """A signed 64-bit fingerprint that tells apart the texts of one doc_id."""
    value = xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def with_text_key(docs: DataFrame, name: str) -> DataFrame:
    """Add the fingerprint of each text to the rows of ``docs`` as ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(map(text_key, batch.column(at).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=[*batch.schema.names, name])

    at = docs.columns.index("text")
    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, LongType())]))


def ranked(suffixes: DataFrame, by: list[str], folder: str) -> DataFrame:
    """(place, rank) of the suffixes that share the columns ``by`` with another one, ranked by these."""
    groups = suffixes.groupBy(*by).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = numbered(groups, by, f"{folder}/order", "among_groups")
    suffixes.join(groups, by).select("place", F.col("among_groups").alias("rank")).write.parquet(f"{folder}/ranks")
    return suffixes.sparkSession.read.parquet(f"{folder}/ranks")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (doc_id, text_key, start, length): runs of lines with an earlier copy, counting lines with a word."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")
    table = line_table(docs, min_words).dropDuplicates(["doc_id", "text_key"])
    table = numbered(table, ["doc_id", "text_key"], f"{folder}/documents", "before", size="room")
    suffixes = table.select(F.posexplode("ids").alias("line", "id"), "before").select((F.col("before") + F.col("line")).alias("place"), "id")
    runs = table.select("doc_id", "text_key", "before", F.explode(F.arrays_zip("starts", "lengths", "counts")).alias("run")).select(
        "doc_id", "text_key", F.col("run.starts").alias("start"), F.col("run.lengths").alias("length"), F.col("run.counts").alias("count"), (F.col("run.counts") >= 0).alias("short"), (F.col("before") + F.col("run.starts")).alias("place")
    )
    found, stretch, ranks = [], 1, ranked(suffixes, ["id"], f"{folder}/1")
    while True:
        some = runs.filter((F.col("length") >= stretch) & (F.col("length") < 2 * stretch)).join(ranks.withColumnRenamed("rank", "first"), "place")
        last = ranks.select(F.col("place").alias("last_place"), F.col("rank").alias("last"))
        named = some.join(last, F.col("place") + F.col("length") - stretch == F.col("last_place"))
        name = ["short", "length", "first", "last"]
        copies = named.groupBy(*name).agg(F.min("place").alias("kept"), F.count("*").alias("n"), F.sum("count").alias("documents"))
        copies = copies.filter((F.col("n") > 1) & (~F.col("short") | (F.col("documents") >= MANY_DOCUMENTS))).drop("n", "documents")
        named.join(copies, name).filter("place > kept").select("doc_id", "text_key", "start", "length").write.parquet(f"{folder}/{stretch}/copies")
        found.append(f"{folder}/{stretch}/copies")
        if 2 * stretch > max(min_words, SHORT_WORDS) or ranks.isEmpty():  # every line of a block has a word
            return spark.read.parquet(*found)
        after = ranks.select((F.col("place") - stretch).alias("place"), F.col("rank").alias("next"))
        stretch *= 2
        ranks = ranked(ranks.join(after, "place"), ["rank", "next"], f"{folder}/{stretch}")


def without_lines(text: str, runs: list[tuple[int, int]]) -> tuple[str, int, int]:
    """The text without the lines in ``runs``, its lines and those removed."""
    lines, words = line_words(text)
    gone = np.zeros(np.count_nonzero(words) + 1, np.int64)
    for start, length in runs:
        gone[start] += 1
        gone[start + length] -= 1
    removed = np.zeros(len(lines), bool)
    removed[words > 0] = np.cumsum(gone[:-1]) > 0
    kept = b"\n".join(line for line, out in zip(lines, removed) if not out)
    return kept.decode("utf-8", "surrogatepass"), len(lines), int(removed.sum())


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (doc_id, text_key, n_lines, n_removed, text) with the text that is left of each row of (doc_id, text)."""
    runs = later_copies(docs, min_words).groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, lengths in zip(*(c.to_pylist() for c in batch.columns[2:])):
                if starts:
                    rows.append(without_lines(text, list(zip(starts, lengths))))
                else:
                    rows.append((text, 0 if text is None else text.count("\n") + 1, 0))
            text, lines, removed = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(lines, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "text_key", "n_lines", "n_removed", "text"])

    keyed = with_text_key(docs.select("doc_id", "text"), "text_key")
    runs = runs.withColumnsRenamed({"doc_id": "run_id", "text_key": "run_key"})
    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key"))
    return (
        keyed.join(runs, same, "left")
        .select("doc_id", "text_key", "text", "starts", "lengths")
        .mapInArrow(cut, "doc_id long, text_key long, n_lines long, n_removed long, text string")
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_key")

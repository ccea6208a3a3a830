"""Removal of byte strings that also start elsewhere in the corpus, by prefix-free parsing.

A rolling hash picks places in a text, its triggers, by their content alone: each
window of ``window`` bytes has one, the place with the least hash among its first
bytes, and equal windows have it at the same distance.  The triggers cut a text
into phrases.  A window is thus the end of a phrase, up to the trigger, followed
by the start of the parse behind it.  In the order of all suffixes of the corpus,
windows stand side by side if both parts are equal, which three steps find out
without putting the windows themselves in order:

1. The text behind a trigger must occur behind another one too, or no window of
   the phrase repeats.  This leaves little of ordinary text.
2. If the whole phrase and its surroundings occur again, all its windows repeat.
   This settles nearly all of highly repetitive text.
3. What is left are the edges of repeated passages.  Their windows are compared one by
   one with those at the same distance from a trigger with the same text behind it.

Defined results: a missing text is an empty one; texts shorter than a window stay;
rows that are equal are copies of each other; rows with an equal or no doc_id are
documents of their own; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.llm.words import mixed
from atlaspark.session import new_work_dir

WINDOW_BYTES = 400
GRAM_BYTES = 8  # that a trigger's hash covers
DEALT = 32  # windows of a phrase that go to the same task

PHRASES = "doc_id long, text_key long, first int, last int, trigger int, behind long, whole long"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def phrases(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start that share a trigger, and the trigger, for all windows of a text."""
    reach, starts = window // 2, len(data) - window + 1
    grams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u8", data, strides=(1,))
    with np.errstate(over="ignore"):
        least = mixed(grams * np.uint64(0x9E3779B97F4A7C15))
    # the place in the low bits makes the first of equal hashes the least
    least = least >> np.uint64(32) << np.uint64(32) | np.arange(len(least), dtype=np.uint64)
    size = 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:starts], least[reach - size : reach - size + starts])
    trigger = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    return first, np.append(first[1:], starts) - 1, trigger[first]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def phrase_table(docs: DataFrame, window: int) -> DataFrame:
    """Rows of ``PHRASES`` for rows of (doc_id, text_key, text)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, sure = xxhash.xxh3_64_intdigest, window - window // 2 + 1  # bytes behind a trigger that all its windows hold
        for batch in batches:
            found, rows, keys = [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                if len(data) >= window:
                    parsed = np.stack(phrases(data, window))
                    found.append(parsed)
                    rows.append(np.full(parsed.shape[1], k))
                    keys += [(signed(digest(data[t : t + sure])), signed(digest(data[a : b + window]))) for a, b, t in parsed.T.tolist()]
            if found:
                at = pa.array(np.concatenate(rows))
                places = [pa.array(x.astype(np.int32)) for x in np.concatenate(found, axis=1)]
                prints = [pa.array(x, pa.int64()) for x in zip(*keys)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_key").take(at), *places, *prints], names=names)

    names = [field.split()[0] for field in PHRASES.split(", ")]
    return docs.mapInArrow(parse, PHRASES)


def same_document(one: str, other: str) -> Column:
    return F.col(f"{one}.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (F.col(f"{one}.text_key") == F.col(f"{other}.text_key"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, first, last): windows that also start elsewhere, as ranges of their starts."""
    table, behind, whole = phrase_table(docs, window), Window.partitionBy("behind"), Window.partitionBy("behind", "whole")
    shared = table.withColumns({"n_behind": F.count("*").over(behind), "n_whole": F.count("*").over(whole), "copy": F.row_number().over(whole.orderBy("trigger"))})
    shared = shared.where("n_behind > 1").withColumn("fewest", F.min("n_whole").over(behind))
    # few phrases are left; written once, so that the texts are parsed and the phrases dealt out only once
    folder = new_work_dir(docs.sparkSession, "repeated_bytes")
    shared.write.parquet(folder)
    shared = docs.sparkSession.read.parquet(folder)
    ids = ["doc_id", "text_key"]
    settled = shared.where("n_whole > 1").select(*ids, "first", "last")
    # the edges of a passage may also repeat what one of the settled phrases holds
    edges = shared.where("fewest = 1 AND copy = 1").groupBy(*ids).agg(F.collect_list(F.struct("first", "last", "trigger", "behind")).alias("edges"))
    texts = docs.alias("d").join(edges.alias("e"), same_document("d", "e")).select("d.*", F.explode("edges").alias("edge")).select(*ids, "edge.*", F.col("text").cast("binary").alias("text"))
    near = texts.withColumn("text", F.substring("text", F.col("first") + 1, F.col("last") - F.col("first") + window))
    # equal windows are equally far from their triggers, so those of a phrase are dealt out by distance
    least, most = F.col("trigger") - F.col("last"), F.col("trigger") - F.col("first")
    dealt = near.select("*", F.explode(F.sequence(F.floor(least / DEALT), F.floor(most / DEALT))).alias("deal"))
    low, high = F.greatest(least, F.col("deal") * DEALT), F.least(most, F.col("deal") * DEALT + DEALT - 1)
    name = lambda distance: F.xxhash64(F.substring("text", (most - distance + 1).cast("int"), F.lit(window)))
    named = dealt.select(*ids, "behind", "deal", (F.col("trigger") - low).cast("int").alias("start"), low.alias("low"), F.transform(F.sequence(low, high), name).alias("names"))
    each = named.repartition("behind", "deal").select(*ids, "behind", "deal", "start", "low", F.posexplode("names").alias("at", "name"))
    same = Window.partitionBy("behind", "deal", F.col("low") + F.col("at"), "name")
    single = each.withColumn("n", F.count("*").over(same)).where("n > 1").select(*ids, (F.col("start") - F.col("at")).alias("first"))
    return settled.unionByName(single.withColumn("last", F.col("first")))


def without_repeats(data: bytes, first: list[int], last: list[int], window: int) -> tuple[bytes, int]:
    """What is left of a text without the windows that start in the given ranges, and the number of gaps."""
    edges = np.zeros(len(data) + 2, np.int64)
    np.add.at(edges, np.array(first) + 1, 1)
    np.add.at(edges, np.array(last) + window + 1, -1)
    gone = np.cumsum(edges) > 0
    kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
    return kept, int(np.count_nonzero(gone[1:] & ~gone[:-1]))


def drop_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Rows of ``KEPT`` for rows of (doc_id, text): a text's bytes without those that a repeated window covers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, last in zip(*(batch.column(name).to_pylist() for name in ("text", "first", "last"))):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept, gaps = without_repeats(data, first, last, window) if first else (data, 0)
                rows.append((len(data), len(data) - len(kept), gaps, kept))
            if rows:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    runs = repeated_windows(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    return docs.alias("d").join(runs.alias("r"), same_document("d", "r"), "left").select("d.doc_id", "d.text", "r.first", "r.last").mapInArrow(cut, KEPT)


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere."""
    kept = drop_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

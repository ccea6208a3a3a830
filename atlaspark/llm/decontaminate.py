"""Benchmark decontamination: documents that hold a passage of a benchmark item.

Everything here is DataFrame expressions:

1. Shingles of five words that a document shares with an item say where a window
   of the item's size would have to start.  An alike window shares at least one,
   so no other windows are needed.
2. Each window gets a SimHash, as each item has.  Fingerprints that differ in at
   most ``RADIUS`` of 64 bits have a block of ``BLOCK_BITS`` bits in which at most
   ``BLOCK_CHANGES`` differ, so an index over the blocks of the items with all such
   changes finds every item within the radius.
3. For these pairs the exact similarity counts: the weight of common shingles as
   a share of the weight of all of both.  A shingle of several items weighs less;
   one that no item has weighs as much as the item's own do on average.

Defined results: words are compared in lower case; a missing text holds nothing;
an item with fewer words than a shingle is one shingle of all of its words; items
without words are left out; items with equal words are searched for once and
reported under each of their ids; different items may share an id or have none;
documents with an equal doc_id are reported together, those without one can't be
reported; empty tables give an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS = 23
BLOCK_BITS = 8
BLOCK_CHANGES = RADIUS // (64 // BLOCK_BITS)


def words(text: str) -> Column:
    """The lower-cased words of a text column."""
    return F.filter(F.split(F.lower(F.col(text)), "[\\x20\\x09-\\x0D]+"), lambda word: word != "")


def bound(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: str) -> Column:
    """Fingerprints of the runs of five words of a text column, in order; null without words."""

    def runs(found: Column) -> Column:
        run = lambda at: F.xxhash64(*(F.get(found, at + k) for k in range(SHINGLE_WORDS)))
        last = F.greatest(F.size(found) - SHINGLE_WORDS, F.lit(0))
        return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(0), last), run))

    return bound(words(text), runs)


def simhash(column: str) -> Column:
    """64 bits, each what most of the shingles in an array have there."""
    zero = F.lit(0).cast("long")

    def bits(found: Column) -> Column:
        votes = lambda at: F.aggregate(found, F.lit(0), lambda sum_, x: sum_ + F.getbit(x, at).cast("int") * 2 - 1)
        set_ = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, lambda all_, at: all_.bitwiseOR(F.when(votes(at) > 0, set_(at)).otherwise(zero)))

    return bound(F.col(column), bits)


def blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint, each with its number."""
    part = lambda bits, k: F.shiftrightunsigned(bits, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) + k * (1 << BLOCK_BITS)
    return bound(F.col(fingerprint), lambda bits: F.array(*(part(bits, k) for k in range(64 // BLOCK_BITS))))


def changed_blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint with every change of up to ``BLOCK_CHANGES`` bits."""
    changes = [sum(1 << bit for bit in bits) for n in range(BLOCK_CHANGES + 1) for bits in combinations(range(BLOCK_BITS), n)]
    return F.flatten(F.transform(blocks(fingerprint), lambda block: F.array(*(block.bitwiseXOR(F.lit(change).cast("long")) for change in changes))))


def with_item_key(items: DataFrame) -> DataFrame:
    """(item_id, item_key, item, item_size) for each item with words; equal words have an equal key."""
    split = items.select("item_id", F.size(words("text")).alias("item_size"), shingles("text").alias("item")).filter("item IS NOT NULL")
    return split.withColumn("item_key", F.xxhash64("item"))


def item_table(items: DataFrame) -> DataFrame:
    """(item_key, item, weights, foreign, item_hash, item_size) for each distinct item with words."""
    each = with_item_key(items).drop("item_id").dropDuplicates(["item_key"])
    among = each.select("item_key", F.explode(F.array_distinct("item")).alias("shingle"))
    weights = among.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighed = among.join(weights, "shingle").groupBy("item_key").agg(
        F.map_from_entries(F.collect_set(F.struct("shingle", "weight"))).alias("weights"), F.avg("weight").alias("foreign")
    )
    return each.join(weighed, "item_key").withColumn("item_hash", simhash("item"))


def windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, start, size, window): the shingles of each window that shares one with an item."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    found = texts.select("doc_id", F.posexplode(shingles("text")).alias("at", "shingle"))
    seeds = items.select(F.posexplode("item").alias("within", "shingle"), F.col("item_size").alias("size")).distinct()
    starts = found.join(seeds, "shingle").select("doc_id", F.greatest(F.col("at") - F.col("within"), F.lit(0)).alias("start"), "size").distinct()
    starts = starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("starts"))
    held = texts.join(starts, "doc_id").select("doc_id", shingles("text").alias("all"), "starts")
    each = held.select("doc_id", "all", F.explode("starts").alias("w")).select("doc_id", "all", "w.*")
    window = F.slice("all", F.col("start") + 1, F.greatest(F.col("size") - (SHINGLE_WORDS - 1), F.lit(1)))
    return each.select("doc_id", "start", "size", window.alias("window")).filter(F.size("window") > 0)


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, start, n_words): the most similar window of each document and item."""
    items = item_table(benchmark)
    hashed = windows(docs, items).withColumn("window_hash", simhash("window"))
    near = hashed.select("*", F.explode(blocks("window_hash")).alias("block")).join(
        items.select("item_key", "item_hash", F.explode(changed_blocks("item_hash")).alias("block")), "block"
    )
    differing = F.bit_count(F.col("window_hash").bitwiseXOR(F.col("item_hash")))
    near = near.filter(differing <= RADIUS).join(items.select("item_key", "item", "weights", "foreign"), "item_key")
    weight = lambda shingles_: F.aggregate(shingles_, F.lit(0.0), lambda sum_, x: sum_ + F.coalesce(F.try_element_at("weights", x), F.col("foreign")))
    alike = weight(F.array_intersect("window", "item")) / weight(F.array_union("window", "item"))
    best = near.withColumn("similarity", alike).filter(F.col("similarity") >= similarity)
    order = F.struct("similarity", (-F.col("start")).alias("start"), (-F.col("size")).alias("size"))
    ids = with_item_key(benchmark).select("item_key", "item_id").distinct()
    return best.groupBy("doc_id", "item_key").agg(F.max(order).alias("best")).join(ids, "item_key").select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start"), (-F.col("best.size")).alias("n_words")
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

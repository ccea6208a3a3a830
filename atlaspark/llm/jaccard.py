"""N-gram Jaccard join: documents whose sets of word shingles are at least 75 % alike.

Two sets of that likeness share most of their tokens, so they must meet in a
prefix of each, whatever the common order of tokens is.  Tokens are ordered from
rare to frequent, which keeps shared passages out of most prefixes:

* A rare token is a key by itself.
* A prefix that is longer by one token must share two tokens.  In short
  documents, which a few common lines can fill, frequent tokens are therefore
  keys in pairs only.  In long documents they stay single keys; both kinds are
  made for the sizes around the limit, so that no two alike documents miss.

Documents with equal sets are one class from the start.  Of the documents with a
common key, each is first compared with the smallest only.  What is linked then
is one component; only documents of different components that still share a key
are compared in pairs.  A group of thousands of near copies so costs one
comparison for each of them, and no link between components is lost.

Documents that merely share a passage have a few common keys, alike ones many;
how many they need follows from their sizes, and only pairs that have them are
compared.  If the smallest document isn't the same for all their keys, the pair
waits for the second step, which counts all of them.

Under a key that many documents share, most pairs are less alike than that.  There
each document carries the parities of its shingles in a few hundred bits.  Two
documents differ in at least as many shingles as in parities, so the join on the
key itself leaves out pairs with too many different ones, and only those.

Every comparison counts the common shingles of both whole texts.

Defined results: a document with fewer words than a shingle has its whole word
sequence as the only shingle; a missing text or one without words has none and is
linked with nothing; rows with an equal doc_id are one node of the graph, which
has the links of them all; rows without an id are linked with nothing and have
no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.components import components
from atlaspark.llm.words import MULTIPLIER, FoldedWords, distinct, mixed
from atlaspark.session import new_work_dir

SHINGLE_WORDS = 5
PERCENT = 75
# Tokens that a task has seen in so many of the documents that it reads are
# frequent.  The order of tokens only decides speed, so this may be a guess, and
# the list that all tasks get may end at a fixed size.
FREQUENT_DOCUMENTS, FREQUENT_TOKENS = 4, 1_000_000
BROADCAST_IDS = 2_000_000  # up to so many documents are picked where their texts are read, more by a shuffle
SHORT = 64  # shingles of a document that has pairs of frequent tokens as keys
PARITY_WORDS = 8  # of 64 bits each
CROWD = 16  # documents with a common key, above which they carry parities


def shingles(text: str | None, words: FoldedWords, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted fingerprints."""
    found = words.of(text)
    width = min(width, len(found))
    if not width:
        return found
    total = found[: len(found) - width + 1].copy()
    for k in range(1, width):
        total *= MULTIPLIER
        total += found[k : len(found) - width + 1 + k]
    return distinct(mixed(total))


def frequent_tokens(docs: DataFrame, width: int) -> np.ndarray:
    """Tokens that many documents share, the least frequent first; at most ``FREQUENT_TOKENS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = FoldedWords(), [], 0

        def shared() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= FREQUENT_DOCUMENTS
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(n[often])], names=["token", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.append(shingles(text, words, width))
                size += len(held[-1])
                if size > 4_000_000:
                    yield shared()
                    held, size = [], 0
        if held:
            yield shared()

    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).toArrow()
    return found.column("token").to_numpy()[::-1].view(np.uint64)


class Ranks:
    """The place of each token in a list of frequent ones, counted from 1; 0 for all others."""

    BITS = 23

    def __init__(self, frequent: np.ndarray):
        order = np.argsort(frequent)
        self.tokens, self.rank = frequent[order], order + 1
        # most tokens are rare, and few of those have the first bits of a frequent one
        self.perhaps = np.zeros(1 << self.BITS, bool)
        self.perhaps[frequent >> np.uint64(64 - self.BITS)] = True

    def of(self, tokens: np.ndarray) -> np.ndarray:
        rank = np.zeros(len(tokens), np.int64)
        some = np.flatnonzero(self.perhaps[tokens >> np.uint64(64 - self.BITS)])
        if len(some):
            at = np.minimum(np.searchsorted(self.tokens, tokens[some]), len(self.tokens) - 1)
            rank[some] = np.where(self.tokens[at] == tokens[some], self.rank[at], 0)
        return rank


def prefix_keys(tokens: np.ndarray, rank: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The keys of a set of sorted tokens; ``rank`` is 0 for rare tokens and orders the frequent ones."""
    n = len(tokens)
    order = np.argsort(rank, kind="stable")
    prefix = n - -(-percent * n // 100) + 1
    keys = []
    if 100 * n >= percent * SHORT:
        keys.append(tokens[order[:prefix]])
    if n <= SHORT:
        longer = order[: prefix + 1]
        keys.append(tokens[longer[rank[longer] == 0]])
        frequent = tokens[longer[rank[longer] > 0]]
        first, second = np.triu_indices(len(frequent), 1)
        keys.append(mixed(frequent[first] * np.uint64(3) + frequent[second]))
    return distinct(np.concatenate(keys))


def least_common(percent: int) -> str:
    """Whether ``common`` keys are enough for documents of n_a and n_b shingles.

    Of the document whose prefix ends first, every token of the prefix that isn't
    common is missing in the other one.  So at most the tokens behind the prefix
    and the common ones are shared, and alike sets share
    percent / (100 + percent) of both sizes together.  Documents with pairs of
    tokens as keys, and ids with several texts, need one common key.
    """
    behind = "greatest({0} * n_a, {0} * n_b) div 100 + 1".format(percent)
    counted = f"100 * least(n_a, n_b) >= {percent * SHORT} AND n_a = most_a AND n_b = most_b"
    return f"NOT ({counted}) OR {100 + percent} * (common + {behind}) >= {percent} * (n_a + n_b)"


def parities(tokens: np.ndarray) -> np.ndarray:
    """For each residue of the tokens, whether an odd number of them has it, as bits of 64-bit numbers."""
    counts = np.bincount((tokens % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def perhaps_alike(percent: int) -> str:
    """Whether documents of n_shingles and n_shingles_b shingles differ in few enough parities, if both have some.

    Alike sets differ in at most (100 - percent) / (100 + percent) of both sizes together.
    """
    different = " + ".join(f"bit_count(parities[{k}] ^ parities_b[{k}])" for k in range(PARITY_WORDS))
    return f"coalesce({100 + percent} * ({different}) <= {100 - percent} * (n_shingles + n_shingles_b), true)"


def sketches(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, keys, parities) of each document; set_key is missing for empty sets."""
    held = docs.sparkSession.sparkContext.broadcast(frequent)  # of bounded size

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ranks = FoldedWords(), Ranks(held.value)
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                tokens = shingles(text, words, width)
                if not len(tokens):
                    rows.append((0, None, None, None))
                    continue
                with np.errstate(over="ignore"):
                    keys = prefix_keys(tokens, ranks.of(tokens), percent).view(np.int64)
                rows.append((len(tokens), xxhash.xxh3_128_digest(tokens), keys, parities(tokens)))
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "set_key", "keys", "parities"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, keys array<long>, parities array<long>")


def linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose texts are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last, one = FoldedWords(), None, np.empty(0, np.uint64)
        for batch in batches:
            alike = []
            for a, text_a, text_b in zip(*(batch.column(k).to_pylist() for k in ("a", "text_a", "text_b"))):
                if (a, text_a) != last:
                    last, one = (a, text_a), shingles(text_a, words, width)
                other = shingles(text_b, words, width)
                common = len(one) + len(other) - len(distinct(np.concatenate((one, other))))
                alike.append(100 * common >= percent * (len(one) + len(other) - common) and common > 0)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    few = ids.count() <= BROADCAST_IDS
    texts = texts.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of (doc_id, text)."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketch = saved(sketches(docs, frequent_tokens(docs, width), width, percent), "sketches")
    sets = sketch.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    first = sets.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copies = saved(sets.select("doc_id", "set_key").join(first, "set_key").filter("doc_id <> class_id").select("doc_id", "class_id").distinct(), "copies")

    keys = sets.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    # only one of each class goes on; its copies have the same keys, unless an id has several texts
    several = sets.groupBy("doc_id").agg(F.min("set_key").alias("one"), F.max("set_key").alias("other")).filter("one <> other")
    same = copies.select("doc_id").join(several, "doc_id", "left_anti")
    met = keys.join(shared.drop("most"), "key").join(same, "doc_id", "left_anti")
    met = saved(met, "met")
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    sizes = sketch.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("n_shingles").alias("n"), F.max("n_shingles").alias("most"))

    def enough(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) of the rows, one for each common key, that have as many keys in common as alike texts do."""
        counted = pairs.groupBy("a", "b").agg(F.count("*").alias("common"))
        of_a, of_b = (sizes.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("most").alias(f"most_{x}")) for x in "ab")
        return counted.join(of_b, "b").join(of_a, "a").filter(least_common(percent)).select("a", "b", "common")

    stars = enough(met.filter("doc_id <> least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")))
    # of several smallest documents, the one with the most keys in common
    stars = saved(stars.groupBy("b").agg(F.max_by("a", "common").alias("a")).select("a", "b"), "stars")
    found = saved(linked(stars, texts, width, percent), "near")
    groups = components(found)
    # documents of different components that share a key
    at = met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    open_keys = at.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("sharing")).filter("least < most")
    at = at.join(open_keys.select("key", "sharing"), "key")
    # an id with several texts has no parities, as any of them may be the one that is alike
    marks = sets.join(several, "doc_id", "left_anti").select("doc_id", "parities").dropDuplicates(["doc_id"])
    at = at.join(marks, "doc_id", "left").withColumn("parities", F.when(F.col("sharing") > CROWD, F.col("parities"))).drop("sharing")
    at = saved(at, "open")
    other = at.select("key", *(F.col(name).alias(f"{name}_b") for name in ("doc_id", "n_shingles", "component", "parities")))
    pairs = at.join(other, "key").filter("doc_id < doc_id_b AND component <> component_b").filter(perhaps_alike(percent))
    pairs = pairs.filter(f"100 * least(n_shingles, n_shingles_b) >= {percent} * greatest(n_shingles, n_shingles_b)")
    pairs = enough(pairs.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"))).select("a", "b").join(stars, ["a", "b"], "left_anti")
    found = found.union(saved(linked(saved(pairs, "pairs"), texts, width, percent), "others"))
    ids = components(found.union(copies.select("doc_id", "class_id")))
    return (
        sketch.join(ids.withColumnRenamed("node", "doc_id").dropDuplicates(["doc_id"]), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of similar documents that each document is in."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))

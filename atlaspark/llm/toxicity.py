"""Toxicity: a factorization machine over hashed terms.

A linear model adds up single words.  A factorization machine also gives every
term a short vector, and the product of two vectors says how much the two terms
mean together: an insult beside the mention of a group, where each alone may be
harmless.  Terms are the distinct lower-cased words of a whole text and their
first characters, which stay when a word is inflected, all hashed.

The model is trained on labelled documents: all of them up to ``MAX_TRAINING``,
beyond it a sample by a hash of the text, which is the same in every run.  Only
term numbers reach the place of training, never texts.

Defined results: a missing or empty text has no terms and gets the model's
basic rate; repeated rows get equal scores; without labelled rows every score
is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TERM_BITS = 18
FACTORS = 4
MAX_TRAINING = 10_000
EPOCHS = 30
BATCH = 64
RATE = 0.05
DECAY = 1e-4
STEM_CHARS = 4
# A term counts only if its share of toxic documents differs from that of all
# by so many standard deviations, in so many training documents at least.
MIN_DEVIATION, MIN_DOCUMENTS = 4.0, 4
THRESHOLD = 0.7
_MARKS = re.compile(r"[!-/:-@\[-`{-~]+")


def _number(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term.encode("utf-8", "replace")) >> (64 - TERM_BITS)


class Terms(dict):
    """Numbers of a word and of its stem, remembered while a task runs; emptied when full."""

    def __init__(self, counted: np.ndarray | None = None):
        self.counted = counted

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        value = (_number(word), _number(f"{word[:STEM_CHARS]}*"))
        if self.counted is not None:
            value = tuple(term for term in value if self.counted[term])
        self[word] = value
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The distinct terms of a text, in order."""
        words = set(_MARKS.sub(" ", text.lower()).split()) if text else ()
        return np.array(sorted({term for word in words for term in self[word]}), np.int32)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class FactorizationMachine:
    """Bias, weights and factor vectors of hashed terms, trained by AdaGrad on the logistic loss."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bias = 0.0
        self.weights = np.zeros(1 << TERM_BITS, np.float32)
        self.counted = np.zeros(1 << TERM_BITS, bool)
        self.factors = random.normal(0, 0.02, (1 << TERM_BITS, FACTORS)).astype(np.float32)

    def raw(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of documents whose terms begin at ``starts``, and their summed factors.

        Each document must have a term.
        """
        v = self.factors[terms]
        sums = np.add.reduceat(v, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(v * v, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[terms], starts) + pairs, sums

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        toxic, clean = np.zeros((2, 1 << TERM_BITS), np.int64)
        for terms, label in zip(documents, labels):
            (toxic if label > 0 else clean)[terms] += 1  # a document has each term once
        among = toxic + clean
        deviation = np.abs(toxic - among * rate) / np.sqrt(np.maximum(among, 1) * rate * (1 - rate))
        self.counted = (among >= MIN_DOCUMENTS) & (deviation >= MIN_DEVIATION)
        documents = [x[self.counted[x]] for x in documents]
        random, filled = np.random.default_rng(seed), [k for k, x in enumerate(documents) if len(x)]
        self.bias = float(np.log(rate / (1 - rate)))
        known_w = np.full(len(self.weights), 1e-2, np.float32)
        known_v = np.full(self.factors.shape, 1e-2, np.float32)
        for _ in range(EPOCHS):
            order = random.permutation(filled)
            for k in range(0, len(order), BATCH):
                some = order[k : k + BATCH]
                sizes = np.array([len(documents[i]) for i in some])
                terms = np.concatenate([documents[i] for i in some])
                z, sums = self.raw(terms, np.cumsum(sizes) - sizes)
                error = np.repeat((sigmoid(z) - labels[some]).astype(np.float32), sizes)
                distinct, at = np.unique(terms, return_inverse=True)
                by_w = np.bincount(at, error, len(distinct)).astype(np.float32) + DECAY * self.weights[distinct]
                slope = error[:, None] * (np.repeat(sums, sizes, axis=0) - self.factors[terms])
                by_v = np.stack([np.bincount(at, slope[:, f], len(distinct)) for f in range(FACTORS)], axis=1)
                by_v = by_v.astype(np.float32) + DECAY * self.factors[distinct]
                known_w[distinct] += by_w**2
                known_v[distinct] += by_v**2
                self.weights[distinct] -= RATE * by_w / np.sqrt(known_w[distinct])
                self.factors[distinct] -= RATE * by_v / np.sqrt(known_v[distinct])
        return self

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(terms) for terms in documents])
        z = np.full(len(documents), self.bias)
        filled = sizes > 0
        if filled.any():
            z[filled] = self.raw(np.concatenate(documents), (np.cumsum(sizes) - sizes)[filled])[0]
        return sigmoid(z)


def train(labelled: DataFrame, limit: int = MAX_TRAINING) -> FactorizationMachine | None:
    """A model from rows of (text, toxic): at most about ``limit`` of them."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Terms()
        for batch in batches:
            found = [numbers.of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in found], pa.binary()), batch.column("toxic")], names=["terms", "toxic"])

    labelled = labelled.filter("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    n = labelled.count()
    if n > limit:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * limit / n))
    rows = labelled.mapInArrow(terms, "terms binary, toxic int").toArrow().sort_by([("terms", "ascending"), ("toxic", "ascending")])
    if not len(rows):
        return None
    labels = rows.column("toxic").to_numpy().astype(np.float32)
    # views of the table's own memory, not copies
    documents = [np.frombuffer(x.as_buffer(), np.int32) for x in rows.column("terms")]
    return FactorizationMachine().fit(documents, labels)


def score(docs: DataFrame, model: FactorizationMachine | None, output: str = "score") -> DataFrame:
    """Add each text's probability of being toxic to the rows of ``docs``.

    A column of the name ``output`` that ``docs`` already has is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size, whatever it was trained on
    kept = [name for name in docs.columns if name.lower() != output.lower()]
    docs = docs.select(*(F.col(f"`{name}`") for name in kept))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = held.value
        numbers = Terms(machine.counted) if machine is not None else None
        for batch in batches:
            values = np.zeros(batch.num_rows)
            if machine is not None:
                values = machine.scores([numbers.of(text) for text in batch.column(text_at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], names=[*batch.schema.names, output])

    text_at = kept.index("text")
    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(output, DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a third of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def trained_on_labels(spark: SparkSession, tables_dir: str) -> FactorizationMachine | None:
    """The model from the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return train(docs.join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, trained_on_labels(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Periodic runs of words, such as a phrase said over and over.

A run is a stretch of words in which words ``period`` apart are equal, for the
smallest such period, and which can't be extended.  Runs of at least
``MIN_REPEATS`` periods and ``MIN_WORDS`` words are found with a dictionary of basic
factors: stretches of 1, 2, 4, 8, ... words get names, equal ones the same name,
each made of two names of half the length.  A period q is looked for among the
stretches of the least length m that is no shorter.  Where such a stretch is followed
by two copies at equal steps of q words, both within 2m, the three occurrences
propose the period q.  In a run this holds from its first word on and up to a fixed
distance from its end, so neighbouring proposals of a period are one run and give its
exact bounds.  Stretches that occur once leave the work, and few are left after two
or three rounds unless a text repeats itself.

Each text is worked on alone.  Defined results: a missing or empty text has no
words and no runs; repeated rows give repeated results; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.llm.words import split_words

MIN_WORDS, MIN_REPEATS = 6, 4
GROUP_WORDS = 500_000  # texts are looked at together up to about so many words
KNOWN_WORDS = 1_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, strongest struct<start:long,length:long,period:long>, collapsed string"


class WordNumbers(dict):
    """A number for each word, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def periodic_runs(names: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs in a sequence of non-negative numbers, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    at, size = np.arange(len(names)), 1
    while len(at) > 2:
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        equal, step = name[1:] == name[:-1], np.diff(place)
        proposed = equal[1:] & equal[:-1] & (step[1:] == step[:-1]) & (step[1:] <= size) & (2 * step[1:] > size)
        start, period = place[:-2][proposed], step[1:][proposed]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        opens = np.ones(len(start), bool)
        opens[1:] = (np.diff(start) != 1) | (np.diff(period) != 0)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(start))[: len(first)] - 1
        length = start[last] + 2 * period[last] + size - start[first]
        runs = np.stack([start[first], length, period[first]], axis=1)
        found.append(runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period[first])])
        # stretches of twice the length consist of two that recur
        recurs = np.append(equal, False) | np.insert(equal, 0, False)
        named = np.full(at[-1] + size + 1, -1)
        named[place[recurs]] = np.cumsum(np.insert(~equal, 0, False))[recurs]
        at = np.flatnonzero(named[: at[-1] + 1] >= 0)
        at = at[named[at + size] >= 0]
        names = named[at] * len(named) + named[at + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by one space, without those of a run behind its first period."""
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def groups(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of texts with about ``GROUP_WORDS`` words."""
    group, size = [], 0
    for text in texts:
        group.append(split_words(text))
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_runs(docs: DataFrame) -> DataFrame:
    """Rows of ``FOUND`` for rows of (doc_id, text).

    ``strongest`` is the run with the most repeats (ties: the first, then the shortest
    period), null without runs; ``collapsed`` is the text with each run cut to one period.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            done = 0
            for group in groups(batch.column("text").to_pylist()):
                if len(numbers) > KNOWN_WORDS:
                    numbers.clear()
                sizes = np.array([len(words) for words in group])
                ends = np.cumsum(sizes)
                words = np.fromiter((numbers[word] for text in group for word in text), np.int64, ends[-1])
                # words of different texts never get the same number
                runs = periodic_runs(np.repeat(np.arange(len(group)), sizes) * (len(numbers) + 1) + words)
                cuts = np.searchsorted(runs[:, 0], [0, *ends])
                runs[:, 0] -= np.repeat(ends - sizes, np.diff(cuts))
                own = [runs[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                lists = [[dict(zip(RUN.names, run)) for run in found.tolist()] for found in own]
                best = [max(found, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for found in lists]
                columns = [pa.array(lists, pa.list_(RUN)), pa.array(best, RUN), pa.array(map(collapsed, group, own), pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(group)), *columns], names=["doc_id", "runs", "strongest", "collapsed"])
                done += len(group)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, FOUND)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the strongest one, and digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return find_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

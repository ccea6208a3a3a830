"""Quality rules: word statistics and zstandard compression bands.

Prose compresses within a narrow band that depends on its length: a longer
text repeats more of itself.  Text below the band is repetitive, text above it
is noise.  Whole documents have a band for their length; chunks of one fixed
size, which show a bad part of a long document, share one band.

Defined results: a missing or empty text has no words and fails the base
rules; texts of any length are read whole; repeated rows give repeated
results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from atlaspark.llm.words import WordHashes, rolling, split_words

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

ZSTD_LEVEL = 3
CHUNK_BYTES = 2048
# Lowest ratio of compressed to plain bytes of acceptable text, by its bytes;
# between two lengths the limit follows the logarithm of the length.
LOWEST_RATIO = {256: 0.56, 512: 0.53, 1024: 0.486, 2048: 0.455, 4096: 0.43, 8192: 0.415, 16384: 0.395, 65536: 0.37, 1048576: 0.34}
HIGHEST_RATIO = {256: 0.85, 1024: 0.75, 4096: 0.65, 65536: 0.6}
CHUNK_RATIOS = (0.455, 0.65)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, lowest_chunk_ratio double, highest_chunk_ratio double"
)


def limit(bands: dict[int, float], size: int) -> float:
    return float(np.interp(np.log2(max(size, 1)), np.log2(list(bands)), list(bands.values())))


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice."""
    windows = rolling(words, width)
    if not len(windows):
        return 0
    _, at, count = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[at] > 1)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS.decode())]
    return len(lines) - len(set(lines))


def ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Compressed share of the whole text, and its least and greatest over full chunks.

    The last chunk ends where the text does, so it may overlap the one before.
    A text shorter than two chunks has no chunks of its own: the whole counts.
    """
    whole = len(compressor.compress(data)) / max(1, len(data))
    if len(data) < 2 * CHUNK_BYTES:
        return whole, whole, whole
    last = len(data) - CHUNK_BYTES
    chunks = [len(compressor.compress(data[k : k + CHUNK_BYTES])) / CHUNK_BYTES for k in (*range(0, last, CHUNK_BYTES), last)]
    return whole, min(chunks), max(chunks)


def within_bands(size: int, whole: float, lowest: float, highest: float) -> bool:
    if not limit(LOWEST_RATIO, size) <= whole <= limit(HIGHEST_RATIO, size):
        return False
    return size < 2 * CHUNK_BYTES or (CHUNK_RATIOS[0] <= lowest and highest <= CHUNK_RATIOS[1])


def measure(text: str | None, hashes: WordHashes, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns of ``SCHEMA`` after doc_id."""
    text = text or ""
    data, words = text.encode("utf-8", "surrogatepass"), split_words(text)
    repeated = repeated_words(hashes.of(words))
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    whole, lowest, highest = ratios(data, compressor)
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, BLANKS))),
        len(data) - len(data.translate(None, SYMBOLS)),
        repeated_lines(text),
        repeated,
        failed,
        not failed and within_bands(len(data), whole, lowest, highest),
        whole,
        lowest,
        highest,
    )


def assess_quality(docs: DataFrame) -> DataFrame:
    """Rows of ``SCHEMA`` for rows of (doc_id, text)."""

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, compressor = WordHashes(), zstandard.ZstdCompressor(level=ZSTD_LEVEL)
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(measure(text, hashes, compressor) for text in batch.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=names)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(assess, SCHEMA)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict for every document."""
    return assess_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))

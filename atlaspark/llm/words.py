"""Words and word fingerprints of text columns, as numpy arrays inside tasks.

A word is a run of characters other than space and the control characters
tab to carriage return; ``bytes.split()`` cuts UTF-8 text exactly there.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Multiplier of the rolling fingerprints: an odd 64-bit constant (2^64 divided
# by the golden ratio), so that products spread over all bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 1_000_000


class WordHashes(dict):
    """64-bit fingerprint of each word, remembered while a task runs.

    The memory is emptied when full; that changes speed only.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; a missing text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class FoldedWords:
    """64-bit fingerprints of the words of a text, with A-Z read as a-z.

    A word's fingerprint is a polynomial over random values of its bytes.  All
    words of a text are added up in one pass, and a factor for the first byte of
    each makes the sum independent of where the word stands.
    """

    def __init__(self):
        self.values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
        self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.values[[0x20, *range(0x09, 0x0E)]] = 0  # between words
        self.powers = self.inverse = np.ones(1, np.uint64)

    def of(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        if len(data) > len(self.powers):
            steps = np.full(max(len(data), 1 << 16), MULTIPLIER)
            self.powers = np.cumprod(steps)
            steps[:] = pow(int(MULTIPLIER), -1, 1 << 64)
            self.inverse = np.cumprod(steps)
        values = self.values[data]
        inside = values != 0
        starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
        if len(inside) and inside[0]:
            starts = np.concatenate(([0], starts))
        if not len(starts):
            return np.empty(0, np.uint64)
        values *= self.powers[: len(data)]
        return mixed(np.add.reduceat(values, starts) * self.inverse[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted values, each once."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit fingerprints, so that their order is random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every run of ``width`` words, by its first word.

    Runs are joined by doubling: two runs of n words give one of 2n, so a
    width costs about two passes for each of its binary digits.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    block, size = hashes, 1
    total, covered = None, 0
    rest = width
    with np.errstate(over="ignore"):
        while rest:
            if rest & 1:
                if total is None:
                    total = block
                else:
                    n = min(len(total), len(block) - covered)
                    total = mixed(total[:n] * MULTIPLIER + block[covered : covered + n])
                covered += size
            rest >>= 1
            if rest:
                block = mixed(block[:-size] * MULTIPLIER + block[size:])
                size *= 2
    return total[: len(hashes) - width + 1]

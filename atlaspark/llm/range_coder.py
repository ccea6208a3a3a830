"""Adaptive range coder for token ids: many blocks coded side by side with numpy.

Every block starts from the same empty model and has its own checksum, so each
can be read without the others.  For each id the model mixes three predictions:

* order 2: the id that last followed the previous two ids,
* order 1: the id that last followed the previous one,
* order 0: how often ids of the same class have come so far in the block.

The share of the range that a prediction gets follows how often it has been
right in the same context: how the last two ids were found, and whether both
predictions agree.  Blocks advance in step, one id of each at a time, so every
operation works on as many ids as there are blocks.

The coder keeps a 62-bit interval and emits words of 31 bits.  The bit above
them holds a carry, which is added to the word before once a block is complete.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
BLOCKS_AT_ONCE = 4096
ID_LIMIT = 1 << 16

WORD = 31
WORD_MASK = (1 << WORD) - 1
SHARE_BITS = 12
LEAST_SHARE, MOST_SHARE, RATE = 36, 4060, 5
SLOT_BITS = 10
REFRESH = 256  # ids after which the classes get new shares
TABLE_1_BITS, TABLE_2_BITS = 11, 12

# Classes of ids for order 0, as (first id, bits of a class's width) from there
# on: the early ids of a byte-pair vocabulary are the most frequent ones.
CLASS_BITS = ((0, 1), (256, 5), (4096, 9))


def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each id; the first id of each class and the bits of its width."""
    ends = [start for start, _ in CLASS_BITS[1:]] + [ID_LIMIT]
    first = [np.arange(start, end, 1 << bits) for (start, bits), end in zip(CLASS_BITS, ends)]
    bits = np.concatenate([np.full(len(x), b) for x, (_, b) in zip(first, CLASS_BITS)])
    return np.repeat(np.arange(len(bits)), 1 << bits), np.concatenate(first), bits


CLASS_OF, CLASS_FIRST, CLASS_WIDTH_BITS = _classes()
N_CLASSES = len(CLASS_FIRST)


class Model:
    """What each of the blocks has shown so far; tables hold one part for each block."""

    def __init__(self, blocks: int):
        lanes = np.arange(blocks)
        self.after_1, self.after_2 = np.zeros(blocks << TABLE_1_BITS, np.uint16), np.zeros(blocks << TABLE_2_BITS, np.uint16)
        self.base_1, self.base_2 = lanes << TABLE_1_BITS, lanes << TABLE_2_BITS
        self.at_1, self.at_2 = self.base_1, self.base_2
        self.share_1, self.share_2 = (np.full(blocks * 18, share) for share in (256, 512))
        self.base_context, self.found = lanes * 18, np.zeros(blocks, np.int64)
        self.context = self.base_context
        self.seen, self.base_class, self.base_slot = np.zeros(blocks * N_CLASSES, np.int32), lanes * N_CLASSES, lanes << SLOT_BITS
        self.mixed, self.steps = np.zeros(blocks, np.int64), 0
        self.deal_classes()

    def deal_classes(self) -> None:
        """Give each class slots by how often it has been seen, at least one."""
        ends = np.cumsum(self.seen.reshape(-1, N_CLASSES) + np.float32(0.1), axis=1, dtype=np.float32)
        ends = (ends * (((1 << SLOT_BITS) - N_CLASSES) / ends[:, -1:])).astype(np.int64)
        ends += np.arange(1, N_CLASSES + 1)
        ends[:, -1] = 1 << SLOT_BITS
        starts = np.zeros_like(ends)
        starts[:, 1:] = ends[:, :-1]
        self.slot_start, self.slot_count = starts.ravel(), (ends - starts).ravel()
        self.slot_class = None  # only reading needs it

    def class_of_slot(self, slots: np.ndarray) -> np.ndarray:
        if self.slot_class is None:
            classes = np.tile(np.arange(N_CLASSES, dtype=np.int16), len(self.base_slot))
            self.slot_class = np.repeat(classes, self.slot_count)
        return self.slot_class[self.base_slot + slots]

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids that order 2 and order 1 expect, and their shares."""
        second, first = self.after_2[self.at_2], self.after_1[self.at_1]
        self.context = self.context + (second == first)
        return second, first, self.share_2[self.context], self.share_1[self.context]

    def learn(self, ids: np.ndarray, classes: np.ndarray, by_2: np.ndarray, by_1: np.ndarray, share_2: np.ndarray, share_1: np.ndarray) -> None:
        """Take in the ids that came and which prediction found them."""
        span = MOST_SHARE - LEAST_SHARE
        self.share_2[self.context] = share_2 + ((by_2 * span + LEAST_SHARE - share_2) >> RATE)
        self.share_1[self.context] = share_1 + (((by_1 * span + LEAST_SHARE - share_1) >> RATE) * ~by_2)
        found = by_2 * 2 + by_1
        self.context = self.base_context + (self.found * 3 + found) * 2
        self.found = found
        self.after_2[self.at_2] = ids
        self.after_1[self.at_1] = ids
        self.seen[self.base_class + classes] += 1
        spread = ids * 40503
        self.at_1 = self.base_1 + ((spread >> 5) & ((1 << TABLE_1_BITS) - 1))
        self.at_2 = self.base_2 + (((spread + self.mixed) >> 7) & ((1 << TABLE_2_BITS) - 1))
        self.mixed = spread * 3
        self.steps += 1
        if self.steps % REFRESH == 0:
            self.deal_classes()


def _write_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the rows of ``ids``: the words of all blocks in turn, and how many each has."""
    columns = np.ascontiguousarray(ids.T).astype(np.int64)
    steps, blocks = columns.shape
    model, low, size = Model(blocks), np.zeros(blocks, np.int64), np.full(blocks, (1 << 2 * WORD) - 1)
    words, used = np.zeros((steps + 2, blocks), np.uint32), np.zeros(blocks, np.int64)
    for row in columns:
        second, first, share_2, share_1 = model.predict()
        by_2 = second == row
        by_1 = (first == row) & ~by_2
        by_0 = ~(by_1 | by_2)
        part = (size >> SHARE_BITS) * share_2
        low += part * ~by_2
        size = np.where(by_2, part, size - part)
        part = (size >> SHARE_BITS) * share_1 * ~by_2
        low += part * by_0
        size = np.where(by_1, part, size - part)
        classes = CLASS_OF[row]
        at = model.base_class + classes
        slot = size >> SLOT_BITS
        one = (slot * model.slot_count[at]) >> CLASS_WIDTH_BITS[classes]
        low += (slot * model.slot_start[at] + one * (row - CLASS_FIRST[classes])) * by_0
        size = np.where(by_0, one, size)
        full = np.flatnonzero(size <= WORD_MASK)
        out = low[full]
        words[used[full], full] = out >> WORD
        used[full] += 1
        low[full] = (out & WORD_MASK) << WORD
        size[full] <<= WORD
        model.learn(row, classes, by_2, by_1, share_2, share_1)
    lanes = np.arange(blocks)
    words[used, lanes] = low >> WORD
    words[used + 1, lanes] = low & WORD_MASK
    used += 2
    carry = np.zeros(blocks, np.uint32)
    for k in range(used.max() - 1, -1, -1):
        row = words[k] + carry
        carry = row >> np.uint32(WORD)
        words[k] = row & np.uint32(WORD_MASK)
    rows = words[: used.max()].T
    return rows[np.arange(rows.shape[1]) < used[:, None]], used


def _read_blocks(words: np.ndarray, used: np.ndarray, steps: int) -> np.ndarray:
    """The ids of blocks whose words stand one after the other."""
    blocks = len(used)
    rows = np.zeros((blocks, used.max() + 1), np.uint32)
    rows[np.arange(rows.shape[1]) < used[:, None]] = words
    rows = np.ascontiguousarray(rows.T).ravel()
    lanes = np.arange(blocks)
    value = (rows[lanes].astype(np.int64) << WORD) | rows[blocks + lanes]
    next_word = lanes + 2 * blocks
    model, size = Model(blocks), np.full(blocks, (1 << 2 * WORD) - 1)
    columns = np.empty((steps, blocks), np.int64)
    for row in columns:
        second, first, share_2, share_1 = model.predict()
        part = (size >> SHARE_BITS) * share_2
        by_2 = value < part
        value -= part * ~by_2
        size = np.where(by_2, part, size - part)
        part = (size >> SHARE_BITS) * share_1 * ~by_2
        by_1 = value < part
        by_0 = ~(by_1 | by_2)
        value -= part * by_0
        size = np.where(by_1, part, size - part)
        slot = size >> SLOT_BITS
        classes = model.class_of_slot(np.minimum(value // slot, (1 << SLOT_BITS) - 1)).astype(np.int64)
        at, bits = model.base_class + classes, CLASS_WIDTH_BITS[classes]
        one = (slot * model.slot_count[at]) >> bits
        rest = value - slot * model.slot_start[at]
        within = np.minimum(rest // one, (1 << bits) - 1)
        value = np.where(by_0, rest - one * within, value)
        size = np.where(by_0, one, size)
        row[:] = np.where(by_0, CLASS_FIRST[classes] + within, np.where(by_2, second, first))
        full = np.flatnonzero(size <= WORD_MASK)
        value[full] = (value[full] << WORD) | rows[np.minimum(next_word[full], len(rows) - 1)]
        next_word[full] += blocks
        size[full] <<= WORD
        model.learn(row, CLASS_OF[row], by_2, by_1, share_2, share_1)
    return columns.T.astype("<u4")


def _checksums(rows: np.ndarray, words: np.ndarray, ends: np.ndarray) -> list[int]:
    """One for each block, over its ids and its words: the last words have bits that no id depends on."""
    starts = np.concatenate([[0], ends[:-1]])
    return [zlib.crc32(words[start:end], zlib.crc32(row)) for row, start, end in zip(rows, starts, ends)]


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Token ids as bytes: counts, then words and checksum of every block, then the words."""
    if len(ids) and int(ids.max()) >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    blocks = -(-len(ids) // block_ids)
    rows = np.zeros(blocks * block_ids, "<u4")
    rows[: len(ids)] = ids
    rows = rows.reshape(blocks, block_ids)
    words, used = [], []
    for k in range(0, blocks, BLOCKS_AT_ONCE):
        some, each = _write_blocks(rows[k : k + BLOCKS_AT_ONCE])
        words.append(some.astype("<u4"))
        used.append(each)
    table = np.empty((blocks, 2), "<u4")
    coded = np.concatenate(words) if blocks else np.empty(0, "<u4")
    if blocks:
        table[:, 0] = np.concatenate(used)
        table[:, 1] = _checksums(rows, coded, np.cumsum(table[:, 0], dtype=np.int64))
    return struct.pack("<QII", len(ids), block_ids, blocks) + table.tobytes() + coded.tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids that :func:`encode` was given; a block with a wrong checksum is an error."""
    n, block_ids, blocks = struct.unpack_from("<QII", data)
    start = struct.calcsize("<QII")
    table = np.frombuffer(data, "<u4", 2 * blocks, start).reshape(blocks, 2)
    words = np.frombuffer(data, "<u4", offset=start + table.nbytes)
    used, ids = table[:, 0].astype(np.int64), np.empty((blocks, block_ids), "<u4")
    ends = np.concatenate([[0], np.cumsum(used)])
    if len(words) != ends[-1]:
        raise ValueError("the coded words are incomplete")
    for k in range(0, blocks, BLOCKS_AT_ONCE):
        some = used[k : k + BLOCKS_AT_ONCE]
        ids[k : k + len(some)] = _read_blocks(words[ends[k] : ends[k + len(some)]], some, block_ids)
    for k, found in enumerate(_checksums(ids, words, ends[1:])):
        if found != table[k, 1]:
            raise ValueError(f"block {k} doesn't match its checksum")
    return ids.ravel()[:n]

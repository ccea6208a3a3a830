"""Token ids of whole texts from a vocabulary file of the tokenizers library.

A byte-level vocabulary never joins characters across a space that stands
between two words: the space opens the next token.  Texts are therefore cut
there, and the ids of each distinct word are looked up after the first time.  A
text whose spaces touch other white space is encoded as a whole, as is one that
holds the string of an added token such as ``<|endoftext|>``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache
from itertools import islice

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
KEPT_WORDS = 150_000  # about 20 MB in each memory of a Python worker
# A byte-level vocabulary writes bytes that aren't printable as characters from 256 on, in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(x for x in range(256) if x not in PRINTABLE)}
_UNSAFE = re.compile(r" \s|\s ")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordMemory:
    """The ids of words that each follow a space.

    Words that aren't known yet are encoded together, with ``encode``; tokens that
    start with a space (``spaced``, by id) tell them apart again.  The first ``kept``
    words, which include the frequent ones, are remembered.
    """

    def __init__(self, encode: Callable[[str], list[int]], spaced: np.ndarray, kept: int = KEPT_WORDS):
        self.encode, self.spaced, self.kept, self.known = encode, spaced, kept, {}

    def ids(self, words: list[str]) -> bytes | None:
        """The ids of all words in turn, or None if they can't be told apart."""
        found = list(map(self.known.get, words))
        if None in found:
            new = list(dict.fromkeys(word for word, ids in zip(words, found) if ids is None))
            ids = np.array(self.encode(" ".join(new)), np.uint32)
            starts = (4 * np.flatnonzero(self.spaced[ids])).tolist()
            if len(starts) != len(new):
                return None
            ids = ids.tobytes()
            met = dict(zip(new, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))))
            self.known.update(islice(met.items(), max(0, self.kept - len(self.known))))
            found = [met[word] if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)


class PieceEncoder:
    """Encodes texts to unsigned 32-bit ids."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        space = chr(BYTE_CHARACTERS[ord(" ")])
        spaced = [(self.tokenizer.id_to_token(k) or "").startswith(space) for k in range(self.tokenizer.get_vocab_size())]
        self.words = WordMemory(lambda text: self._ids(f" {text}"), np.array(spaced), kept)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        first, *words = text.split(" ")
        apart = words and words[-1] and not _UNSAFE.search(text) and not any(token in text for token in self.added)
        ids = self.words.ids(words) if apart else None
        if ids is None:
            return np.array(self._ids(text), np.uint32)
        return np.frombuffer(np.array(self._ids(first), np.uint32).tobytes() + ids if first else ids, np.uint32)


@cache
def encoder(path: str) -> PieceEncoder:
    """The one encoder of a Python worker, which keeps it from task to task."""
    return PieceEncoder(path)

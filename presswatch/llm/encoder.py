"""Token ids of whole texts, from a byte-level BPE vocabulary file.

The vocabulary splits a text into words, marks and spaces before it joins bytes,
so a text can be cut where such parts always end, and each distinct piece
encoded once.  Pieces repeat so often that this takes a fraction of the time of
encoding whole texts; the ids are the same.
"""

from __future__ import annotations

import os
import re

import numpy as np

from presswatch.llm.words import WHITE_SPACE, Texts, span_hashes

MAX_PIECES = 3_000_000  # remembered at a time; then forgotten together

_ALNUM = np.zeros(256, dtype=bool)
for _first, _last in ("09", "AZ", "az"):
    _ALNUM[ord(_first) : ord(_last) + 1] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[0x21:0x7F] = ~_ALNUM[0x21:0x7F]
_MARK[ord("'")] = False  # may begin an ending such as 's
_MULTIPLY, _DIVIDE = 0x97, 0xB7  # last bytes of the two signs among the letters led by 0xC3


def tokenizer_file(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 50k one in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_of(texts: Texts, special: re.Pattern[bytes] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of pieces that can be encoded apart, and each text's first
    piece.  The line feed that closes a text in the buffer is in none of them.

    A piece ends where a space follows what is surely none, and where a mark
    follows a letter or digit.  What ``special`` finds is a piece of its own.
    """
    data = texts.data
    back = np.concatenate([np.zeros(3, np.uint8), data])
    last, second, third = back[2:-1], back[1:-2], back[:-3]
    latin = (second == 0xC3) & (last != _MULTIPLY) & (last != _DIVIDE)
    solid = ((last < 0x80) & ~WHITE_SPACE[last] & (last >= 0x20)) | ((second >= 0xC3) & (second < 0xE0)) | (third >= 0xE4)
    cut = (WHITE_SPACE[data] & solid) | (_MARK[data] & (_ALNUM[last] | latin))
    closing = texts.bounds[1:] - 1
    for found in special.finditer(data) if special else ():
        cut[found.start() : found.end()] = False
        cut[[found.start(), found.end()]] = True
    cut[texts.bounds[:-1]] = True
    cut[closing] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))
    real = np.ones(len(start), dtype=bool)
    real[np.searchsorted(start, closing)] = False
    start, end = start[real], end[real]
    return start, end, np.append(np.searchsorted(start, texts.bounds[:-1]), len(start))


class Encoder:
    """Encodes texts, and remembers the ids of the pieces it has met."""

    _loaded: dict[str, Encoder] = {}

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        # The vocabulary's own marks, such as one for the end of a text, are found before words are.
        marks = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, marks))) if marks else None
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        names = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(names.values()) + 1, dtype=np.int64)  # a token's name has one character a byte
        self.token_bytes[list(names.values())] = [len(name) for name in names]
        self._forget()

    @classmethod
    def get(cls, vocabulary: str) -> Encoder:
        """One encoder for each vocabulary in a Python worker, kept between tasks."""
        if vocabulary not in cls._loaded:
            cls._loaded[vocabulary] = cls(vocabulary)
        return cls._loaded[vocabulary]

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # piece hashes, sorted
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # their ids in the pool
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0

    def _encode_apart(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each piece.  For speed, pieces are joined by line feeds, which keep
        them apart unless spaces touch; those that begin or end in spaces, or hold a
        line feed, are encoded alone."""

        def encode(text: str) -> np.ndarray:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

        out: list = [None] * len(pieces)
        joined = [k for k, p in enumerate(pieces) if "\n" not in p and not p[-1].isspace() and not p[:2].isspace()]
        for at in range(0, len(joined), 500):
            part = joined[at : at + 500]
            ids = encode("\n".join([pieces[k] for k in part]))
            cuts = np.flatnonzero(ids == self.line_feed)
            if len(cuts) == len(part) - 1:
                for k, lo, hi in zip(part, [0, *(cuts + 1)], [*cuts, len(ids)]):
                    out[k] = ids[lo:hi]
        return [encode(piece) if ids is None else ids for piece, ids in zip(pieces, out)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self._encode_apart(pieces)
        size = np.array([len(x) for x in found], dtype=np.int64)
        total = int(size.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool), np.uint32)])
        first = self.used + np.cumsum(size) - size
        self.pool[self.used : self.used + total] = np.concatenate(found)
        self.used += total
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.size = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.first, first), (self.size, size)))

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return pieces_of(texts, self.special)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin among them."""
        start, end, first = self.pieces(texts)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        keys, sample, which = np.unique(span_hashes(texts.data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > MAX_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), dtype=bool)
        if new.any():
            buffer = texts.data.tobytes()
            self._learn(keys[new], [buffer[start[k] : end[k]].decode("utf-8", "replace") for k in sample[new]])
            at = np.searchsorted(self.keys, keys)
        size = self.size[at][which]
        bounds = np.concatenate([[0], np.cumsum(size)])
        shift = self.first[at][which] - bounds[:-1]
        return self.pool[np.arange(bounds[-1]) + np.repeat(shift, size)], bounds[first]

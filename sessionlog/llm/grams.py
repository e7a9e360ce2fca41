"""Hashed character n-grams of words, for a batch of texts at once in numpy.

Texts are lower-cased; words are runs of ASCII letters and non-ASCII bytes. The boundary on either
side of a word counts as a character, so n-grams at a word's ends are its affixes. N-grams are
hashed to `BUCKETS` ids for each size.
"""

from __future__ import annotations

import re

import numpy as np

SIZES = (4, 5, 6)
BITS = 17
BUCKETS = 1 << BITS
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, size=(max(SIZES), 256), dtype=np.uint32)
_BOUNDARY = 0x20
_LETTER = np.full(256, _BOUNDARY, dtype=np.uint8)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[0x80:] = np.arange(0x80, 0x100)

#: Words in a piece of a long text, a multiple of what other modules take at once.
PIECE = 1 << 15
_PIECES = re.compile(rf"[^a-z\x80-\U0010FFFF]*(?:[a-z\x80-\U0010FFFF]++[^a-z\x80-\U0010FFFF]*+){{1,{PIECE}}}+")


class Words:
    """The words of some texts: `starts` and `ends` in `data`; text i has words first[i] to first[i + 1]."""

    def __init__(self, texts: list[str | None]) -> None:
        raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        padded = b" " + b" ".join([*raw, b" " * max(SIZES)])
        self.data = _LETTER[np.frombuffer(padded, dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(self.data != _BOUNDARY))
        self.starts, self.ends = edges[::2] + 1, edges[1::2] + 1
        sizes = np.fromiter((len(r) + 1 for r in raw), dtype=np.int64, count=len(raw))
        self.first = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]) + 1)

    def ids(self, size: int) -> np.ndarray:
        """The bucket of the n-gram that begins at each byte."""
        span = len(self.data) - size + 1
        codes = np.zeros(span, dtype=np.uint32)
        for place in range(size):
            codes += _CODES[place][self.data[place : place + span]]
        codes *= np.uint32(0x9E3779B1)
        return codes >> np.uint32(32 - BITS)

    def counts(self, size: int) -> np.ndarray:
        """How many n-grams each word has, boundaries included."""
        return np.maximum(self.ends - self.starts + 3 - size, 0)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a figure of each word by text."""
        sums = np.concatenate([np.zeros((1, *per_word.shape[1:])), np.cumsum(per_word, axis=0, dtype=np.float64)])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of weights[size index, bucket] over the n-grams of each word."""
        out = np.zeros(len(self.starts))
        for row, size in zip(weights, SIZES, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(row[self.ids(size)], dtype=np.float64)])
            begin = self.starts - 1
            out += sums[begin + self.counts(size)] - sums[begin]
        return out

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Every n-gram as (word number, feature); features of different sizes do not overlap."""
        words, features = [], []
        for k, size in enumerate(SIZES):
            counts = self.counts(size)
            word = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
            words.append(word)
            features.append(self.ids(size)[self.starts[word] - 1 + place].astype(np.int64) + k * BUCKETS)
        return np.concatenate(words), np.concatenate(features)


def cut_long(texts: list[str | None], most_chars: int = 500_000) -> tuple[list[str | None], np.ndarray]:
    """Texts over `most_chars` cut into pieces of `PIECE` words; returns all pieces and the number of each one's text."""
    pieces, owner = [], []
    for i, text in enumerate(texts):
        own = [text] if len(text or "") <= most_chars else _PIECES.findall(text.lower()) or [""]
        pieces += own
        owner += [i] * len(own)
    return pieces, np.array(owner, dtype=np.int64)


def slices(texts: list[str | None], most_chars: int = 500_000) -> list[slice]:
    """Cut a batch so that each part holds about `most_chars` characters; a longer text stands alone."""
    parts, begin, held = [], 0, 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > most_chars:
            parts.append(slice(begin, i))
            begin, held = i, 0
        held += size
    return [*parts, slice(begin, len(texts))]

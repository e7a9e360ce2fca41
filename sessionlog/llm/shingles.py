"""Word and shingle fingerprints of whole texts, computed for a batch of texts at once in numpy.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z. A shingle is `width`
consecutive words; a text with fewer words has one shingle, its whole word sequence. Fingerprints
are 64 bits wide and depend only on the text, so every task and every run agrees on them.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 16
_CHARACTERS = 1 << 20
_PLACE = _RANDOM.integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds give independent orders of the same values."""
    v = values + np.uint64(seed * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts in order, and each text's first word (one more entry ends the last)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter((len(r) + 1 for r in raw), dtype=np.int64, count=len(raw))
    data = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), first
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE, dtype=np.uint64))
    sums = np.empty(len(starts), dtype=np.uint64)
    # In blocks, as every byte takes dozens of bytes of memory here.
    for i in range(0, len(starts), _BLOCK):
        sizes, span = lengths[i : i + _BLOCK], slice(starts[i], ends[min(i + _BLOCK, len(ends)) - 1])
        begin = np.cumsum(sizes) - sizes
        offset = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        sums[i : i + _BLOCK] = np.add.reduceat(_BYTE[data[span][inside[span]]] * powers[offset], begin)
    return mix(sums + lengths.astype(np.uint64)), first


def shingle_hashes(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text; none for a text without words.

    Takes a million characters at a time, so memory hardly depends on the number of texts.
    """
    sets, begin, size = [], 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= _CHARACTERS or end == len(texts):
            sets += _shingle_sets(texts[begin:end], width)
            begin, size = end, 0
    return sets


def _shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    words, first = word_hashes(texts)
    count = max(0, len(words) - width + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        rolled += words[place : place + count] * _PLACE[place]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        else:
            short = words[a:b] * _PLACE[: b - a]
            sets.append(mix(short.sum(keepdims=True, dtype=np.uint64), seed=int(b - a)) if b > a else short)
    return sets

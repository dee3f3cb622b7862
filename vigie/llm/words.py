"""Vectorised word and shingle hashing over batches of whole texts.

Words are maximal runs of bytes outside ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.
Hashes are 64 bits wide. Memory stays bounded: texts are hashed in slices of
about two megabytes, cut at white space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + _BASE)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) >= n:
        return _powers["up"], _powers["down"]
    n = max(n, SLICE_BYTES + 1)
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    tables = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    if n == SLICE_BYTES + 1:
        _powers["up"], _powers["down"] = tables
    return tables[0], tables[1]


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  #: uint64, one per word
    starts: np.ndarray  #: first byte of each word in ``data``
    ends: np.ndarray    #: byte after each word
    bounds: np.ndarray  #: words of text i are bounds[i] to bounds[i + 1]
    data: bytes         #: the texts in UTF-8, one space after each


def split_words(texts: Sequence[str | None]) -> Words:
    """Hash every word of every text; a null text has no words."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b" ".join([*encoded, b""]) if encoded else b""
    first = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + SLICE_BYTES, len(data))
        if stop < len(data):
            cut = data.rfind(b" ", at, stop)
            stop = (cut if cut >= 0 else data.index(b" ", stop)) + 1
        part = np.frombuffer(data, np.uint8, stop - at, at)
        edge = np.flatnonzero(np.diff(IS_SPACE[part].astype(np.int8), prepend=1, append=1))
        s, e = edge[::2], edge[1::2]
        up, down = _power_tables(len(part) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[part] * up[:len(part)], dtype=np.uint64)])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64), data)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, first), data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + hashes[k:k + n]
    return mix(total + np.uint64(size))


def shingle_sets(texts: Sequence[str | None], size: int = 5) -> list[np.ndarray]:
    """For each text its distinct word shingles as sorted hashes.

    A text with fewer than ``size`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    return [own for some in text_slices(texts) for own in _shingle_sets(some, size)]


def text_slices(texts: Sequence[str | None]) -> Iterator[Sequence[str | None]]:
    """The texts in groups of about SLICE_BYTES; a longer text stands alone."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        length = len(text) if text else 0
        if held + length > SLICE_BYTES and k > first:
            yield texts[first:k]
            first, held = k, 0
        held += length
    yield texts[first:]


def _shingle_sets(texts: Sequence[str | None], size: int) -> list[np.ndarray]:
    words = split_words(texts)
    windows = window_hashes(words.hashes, size)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        own = windows[a:b - size + 1] if b - a >= size else window_hashes(words.hashes[a:b], b - a) if b > a else windows[:0]
        own = np.sort(own)
        fresh = np.ones(len(own), bool)
        fresh[1:] = own[1:] != own[:-1]
        sets.append(own[fresh])
    return sets

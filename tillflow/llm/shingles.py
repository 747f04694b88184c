"""Word and word-shingle hashes of many texts at once, computed with numpy inside tasks.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. All of those are single bytes in UTF-8, so words are found on the raw bytes.
Hashes are 64-bit and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the arrays in use.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD93

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_CODES = np.random.Generator(np.random.PCG64(20)).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes spread over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, modulo 2**64."""

    def run(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES + 1)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, offsets) of consecutive texts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start byte, end byte) of every word, and the index of each text's first word (n + 1)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SEPARATOR[data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash of each word; `lower` takes A-Z as a-z."""
    powers, inverse = _usual_powers() if len(data) <= SLICE_BYTES else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words within each text, and each text's first one (n + 1).

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_firsts = np.concatenate(([0], np.cumsum(per_text)))
    full = max(0, len(words) - size + 1)
    rolled = np.zeros(len(words), np.uint64)
    step = 1
    for k in range(size):
        rolled[:full] += words[k : k + full] * np.uint64(step)
        step = step * _STEP % 2**64
    for text in short:
        value = 0
        for word in words[firsts[text] : firsts[text + 1]][::-1]:
            value = (value * _STEP + int(word)) % 2**64
        rolled[firsts[text]] = (value + int(counts[text]) * _BASE) % 2**64
    left = np.repeat(firsts[:-1] - out_firsts[:-1], per_text)
    return mixed(rolled[np.arange(out_firsts[-1]) + left]), out_firsts


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, offsets in text_slices(texts):
        starts, ends, firsts = word_spans(data, offsets)
        found, bounds = shingle_hashes(word_hashes(data, starts, ends), firsts, size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(found[a:b])

"""Sets of word shingles as 64-bit hashes, computed for whole Arrow batches of texts at once.

A word is a run of bytes other than white space (``\\x20``, ``\\x09``-``\\x0D``); ASCII letters are
lower-cased.  A text's set holds the distinct hashes of its overlapping runs of ``size`` words; a
text with fewer words has its whole word sequence as one shingle, and a text without words has the
empty set.  Hashes depend on the words alone, never on their position or on the white space between
them, so equal shingles of different texts are equal numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_CHUNK_BYTES = 1 << 20
_rng = np.random.Generator(np.random.PCG64(20_011))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_powers_up = _powers(_BASE, 2 * _CHUNK_BYTES)
_powers_down = _powers(_INVERSE, 2 * _CHUNK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about a megabyte together; a longer text is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for first, last in _chunks(offsets):
        own = offsets[first:last + 1] - offsets[first]
        chunk = data[offsets[first]:offsets[last]]
        n = len(chunk)
        if n == 0:
            for _ in range(last - first):
                yield np.zeros(0, np.uint64)
            continue
        up, down = ((_powers_up, _powers_down) if n <= len(_powers_up)
                    else (_powers(_BASE, n), _powers(_INVERSE, n)))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[chunk] * up[:n], out=total[1:])
        space = _SPACE[chunk]
        cut = np.ones(n + 1, dtype=bool)
        cut[1:-1] = space[1:] | space[:-1]
        cut[own] = True
        edges = np.flatnonzero(cut)
        starts = edges[:-1]
        inside = ~space[starts]
        starts, ends = starts[inside], edges[1:][inside]
        words = mix((total[ends] - total[starts]) * down[starts])
        bounds = np.searchsorted(starts, own)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield words[a:b]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes (63 bits, so signed order is the same) of one text."""
    if len(words) == 0:
        return np.zeros(0, np.int64)
    if len(words) < size:
        place = _PLACE[:len(words)]
        return (mix((words * place).sum(keepdims=True) + np.uint64(len(words))) >> np.uint64(1)).view(np.int64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * _PLACE[i]
    total = np.sort((mix(total) >> np.uint64(1)).view(np.int64))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def text_hashes(texts: list[str]) -> np.ndarray:
    """A 64-bit hash of each whole text."""
    return np.fromiter((xxhash.xxh3_64_intdigest(t) for t in texts), np.uint64, len(texts))

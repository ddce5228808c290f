"""Words, word windows and lines of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of characters other than the ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return).  The functions work on the UTF-8 bytes of many texts at once;
``slices`` bounds how many bytes that is, and a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose every output bit depends on every input bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=2)
def _weights(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=np.uint64) * U(0x9E3779B97F4A7C15)) | U(1)


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text borders within the bytes) of texts in a row."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    _, borders, data = texts.buffers()
    at = np.frombuffer(borders, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def run_hashes(data: np.ndarray, counted: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes; a run ends where the next starts.  Only ``counted`` bytes
    matter, and in each run they come first."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
    size = 1 << int(lengths.max()).bit_length()
    terms = _weights(max(size, 4096))[place] * (data[starts[0] :].astype(np.uint64) + U(1))
    terms *= counted[starts[0] :]
    return mix(np.add.reduceat(terms, starts - starts[0]))


def words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, byte where it starts, word borders of the texts)."""
    inside = ~SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[borders[:-1][borders[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    return run_hashes(data, inside, starts), starts, np.searchsorted(starts, borders)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` words in a row, texts' borders ignored."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _weights(4096)[k]
    return mix(total)


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles, A-Z in lower case.

    A text of fewer words has its whole word sequence as its one shingle; one without words, or
    a null, has none.
    """
    for _, data, borders in slices(texts):
        hashes, _, at = words(LOWER[data], borders)
        every = windows(hashes, size)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= size:
                yield np.unique(every[a : b - size + 1])
            elif b > a:
                yield mix(windows(hashes[a:b], int(b - a)) + U(b - a))
            else:
                yield np.zeros(0, np.uint64)

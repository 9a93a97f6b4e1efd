"""Byte-level views of Arrow text columns and the hashes that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Its inverse modulo 2**64, so that a word's hash does not depend on where the word stands.
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
#: Longest stretch hashed at once; longer texts are hashed piece by piece, cut between words.
STRETCH = 1 << 18
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each value begins and ends in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def values(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each value of a string column."""
    data, bounds = utf8(column)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield data[start:end]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2**64; the table is kept for the next call."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        size = max(n, STRETCH + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[int(base)] = table
    return table[:n]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a text, in order: a 64-bit hash, and where it begins and ends.

    Words are the longest runs without ASCII white space; A-Z count as a-z.
    """
    found, before = [], 0
    while len(text):
        end = len(text)
        if end > STRETCH:
            gaps = np.flatnonzero(SPACE[text[:STRETCH]])
            end = int(gaps[-1]) + 1 if len(gaps) else STRETCH + int(np.argmax(np.append(SPACE[text[STRETCH:]], True)))
        part, text = LOWER[text[:end]], text[end:]
        solid = np.concatenate(([False], ~SPACE[part], [False]))
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        start, stop = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[part] * powers(MULTIPLIER, len(part)))))
        hashes = mix((sums[stop] - sums[start]) * powers(INVERSE, len(part) + 1)[start] + (stop - start).astype(np.uint64))
        found.append((hashes, start + before, stop + before))
        before += end
    if len(found) == 1:
        return found[0]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """The hash of each word of a text."""
    return words(text)[0]


def shingles(text: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of every run of ``width`` words; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text)
    width = min(width, len(hashes))
    if not width:
        return hashes
    runs = hashes[: len(hashes) - width + 1]
    for k in range(1, width):
        runs = mix(runs * MULTIPLIER + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(runs)

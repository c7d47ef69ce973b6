"""Hash words and word shingles of whole Arrow columns with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer document is hashed alone.
SLICE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, grown by doubling and kept."""
    while len(known := _powers[base]) < n:
        _powers[base] = np.concatenate([known, known * (known[-1:] * base)])
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE, rows: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, UTF-8 bytes, offsets)`` of runs of at most ``rows`` rows; a missing text has no bytes."""
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8) if ends[-1] else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            to = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            to = min(to, row + rows)
            yield row, data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
            row = to


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and for each row the index of its first word (one more entry at the end)."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    inside = ~space
    starts = np.flatnonzero(inside & (np.concatenate([[True], space[:-1]]) | edge[:n]))
    ends = np.flatnonzero(inside & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[lower] * powers(BASE, n))])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, n + 1)[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``k`` words in a row; fewer words make one shingle, none make none."""
    words, first = word_hashes(data, offsets)
    weights = powers(INVERSE, k + 2)
    rolled = np.zeros(max(0, len(words) - k + 1), np.uint64)
    for i in range(k):
        rolled += words[i : len(rolled) + i] * weights[i + 1]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= k:
            own = np.sort(rolled[a : b - k + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            out.append(mixed(np.array([(words[a:b] * weights[1 : b - a + 1]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

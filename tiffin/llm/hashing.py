"""Words of whole Arrow batches and 64-bit hashes of runs of words, as numpy arrays.

A word is a run of bytes without blank, tab or line break. Run hashes are polynomials over
the values of the run, so that every run of a batch comes from one running sum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Values summed at once; longer inputs take more steps.
STEP = 1 << 18
_BASE = 0x5851F42D4C957F2D
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of a batch of texts: their hashes and the row of each; `first[i]` is row i's first word."""

    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of values[start:stop] for each run; both bounds must ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(stops, low + STEP, "right")))
        size = int(stops[j - 1]) - low
        if size > len(_powers_cache[0]):
            _powers_cache[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
        up, down = _powers_cache
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((values[low:low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=total[1:])
        a, b = starts[i:j] - low, stops[i:j] - low
        out[i:j] = (total[b] - total[a]) * down[np.minimum(a, size - 1)]
        i = j
    return mix(out)


_powers_cache = [_powers(_BASE, STEP), _powers(pow(_BASE, -1, 1 << 64), STEP)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of `texts`, nulls as empty, and the bounds of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def word_bounds(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops in the bytes of a batch."""
    inside = ~_BLANK[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    before = np.r_[False, inside[:-1]] & ~edge[:-1]
    after = np.r_[inside[1:], False] & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; `lower` takes A-Z as a-z."""
    raw, bounds = text_bytes(texts)
    if lower:
        raw = _LOWER[raw]
    starts, stops = word_bounds(raw, bounds)
    first = np.searchsorted(starts, bounds)
    return Words(run_hashes(raw, starts, stops), np.repeat(np.arange(len(texts)), np.diff(first)), first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every run of `size` words within one text."""
    starts = np.arange(max(0, len(found.hashes) - size + 1))
    starts = starts[found.row[starts] == found.row[starts + size - 1]]
    return starts, run_hashes(found.hashes, starts, starts + size)


def slices(texts: pa.Array, most: int = 1_000_000):
    """Consecutive (start, length) row ranges of about `most` bytes; a longer text stands alone."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield start, stop - start
        start = stop

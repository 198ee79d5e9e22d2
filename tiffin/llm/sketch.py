"""A count-min sketch of hashes, built in parts and merged, that tells which hashes may repeat.

Each hash adds one to a cell in each of ROWS rows, and its count is at most the smallest of
its cells. So a hash that occurs twice is always reported; a hash that occurs once is
reported only when all its cells are shared. The merged sketch keeps two bits a cell and has
a fixed size of ROWS * 2**bits / 4 bytes, whatever the input. When the cells fill up, more
hashes are reported and results stay whole; raise `bits` for larger inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.hashing import mix
from tiffin.llm.tables import in_small_batches

ROWS = 2
BITS = 26
PART_BITS = 20
# A cell's level is the number of these counts that it reaches.
LEVELS = (2, 8, 64)
# Hashes a task gathers before it hands on their cell counts.
GATHERED = 250_000

_PARTS = "part int, cells binary, counts binary"


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(hashes, row + 1) >> np.uint64(64 - bits)).astype(np.uint32)


def _counted(gathered: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Cell counts of the gathered hashes, one row for each part of the sketch."""
    hashes = np.concatenate(gathered or [np.zeros(0, np.uint64)])
    for row in range(ROWS):
        cells, counts = np.unique(_cells(hashes, row, bits), return_counts=True)
        bounds = np.searchsorted(cells, np.arange((1 << bits - PART_BITS) + 1) << PART_BITS)
        parts = [(row << bits - PART_BITS | p, a, b) for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        counts = np.minimum(counts, 255).astype(np.uint8)
        yield pa.record_batch([pa.array([p for p, _, _ in parts], pa.int32()),
                               pa.array([cells[a:b].tobytes() for _, a, b in parts], pa.binary()),
                               pa.array([counts[a:b].tobytes() for _, a, b in parts], pa.binary())],
                              ["part", "cells", "counts"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part and pack their levels, four to a byte."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total = totals.setdefault(part, np.zeros(1 << PART_BITS, np.uint8))
            at = np.frombuffer(cells, np.uint32) & np.uint32((1 << PART_BITS) - 1)
            total[at] = np.minimum(total[at].astype(np.uint16) + np.frombuffer(counts, np.uint8), 255)
    for part, total in totals.items():
        level = sum((total >= least).astype(np.uint8) for least in LEVELS).reshape(-1, 4)
        packed = level[:, 0] | level[:, 1] << 2 | level[:, 2] << 4 | level[:, 3] << 6
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["part", "levels"])


class Sketch:
    """The merged sketch, shared with all tasks."""

    def __init__(self, levels, bits: int):
        self.levels, self.bits = levels, bits

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """0 for hashes that occur once for certain, else a class of the estimated count from 1 to 3."""
        out = np.full(len(hashes), len(LEVELS), np.uint8)
        for row in range(ROWS):
            cells = _cells(hashes, row, self.bits)
            packed = self.levels.value[row][cells >> np.uint32(2)]
            np.minimum(out, packed >> (2 * (cells & np.uint32(3))).astype(np.uint8) & 3, out=out)
        return out


def sketch(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = BITS) -> Sketch:
    """Count what `hashes` yields for each batch of `df`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for found in hashes(batch):
                gathered.append(found)
                if sum(map(len, gathered)) >= GATHERED:
                    yield from _counted(gathered, bits)
                    gathered = []
        yield from _counted(gathered, bits)

    parts = ROWS << bits - PART_BITS
    merged = in_small_batches(df).mapInArrow(count, _PARTS).repartition(min(parts, df.sparkSession.sparkContext.defaultParallelism * 2), "part")
    levels = np.zeros((ROWS, 1 << bits - 2), np.uint8)
    flat = levels.reshape(parts, -1)
    for row in merged.mapInArrow(_merge, "part int, levels binary").toLocalIterator():  # of the fixed size above
        flat[row.part] = np.frombuffer(row.levels, np.uint8)
    return Sketch(df.sparkSession.sparkContext.broadcast(levels), bits)

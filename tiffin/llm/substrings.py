"""Removal of passages that an earlier document already has.

A window is WINDOW consecutive words of one document. Every word is removed that lies in a
window whose words also stand, in the same order, in a document with a smaller id. Counting
all windows exactly would shuffle the corpus several times over. So a first pass counts
anchors in a count-min sketch, and a second pass groups exactly only the windows whose
anchor may repeat. The anchor of a window is the run of ANCHOR words in it with the smallest
hash. Equal windows have equal anchors, so no repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.hashing import Words, mix, run_hashes, shingles, slices, text_bytes, word_bounds, words
from tiffin.llm.sketch import Sketch, sketch
from tiffin.llm.tables import stored

WINDOW = 50
ANCHOR = 16
# Size of the sketch: there are about 18 times fewer anchors than words.
SKETCH_BITS = 26
NO_ID = (1 << 63) - 1


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each `reach` consecutive values, from running minima over blocks of that size."""
    size = len(values) - reach + 1
    padded = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[reach - 1:reach - 1 + size])


def anchors(found: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the hash of its anchor."""
    starts, _ = shingles(found, window)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    runs = np.full(len(found.hashes), np.iinfo(np.uint64).max, np.uint64)
    at, hashes = shingles(found, anchor)
    runs[at] = hashes
    return starts, lowest_in_reach(runs, window - anchor + 1)[starts]


def _anchor_hashes(window: int, anchor: int):
    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start, size in slices(batch.column("text")):
            found = words(batch.column("text").slice(start, size))
            starts, lowest = anchors(found, window, anchor)
            row = found.row[starts]
            # Neighbouring windows of a text mostly share one anchor, which then counts once.
            yield lowest[np.r_[True, (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])]] if len(row) else lowest
    return hashes


def _row_key() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit((1 << 31) - 1)).cast("int")


def _windows(docs: DataFrame, anchors_seen: Sketch, window: int, anchor: int) -> DataFrame:
    """Windows that may repeat: two hashes of their words, their document and first word."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size in slices(batch.column("text")):
                part = batch.slice(start, size)
                found = words(part.column("text"))
                starts, lowest = anchors(found, window, anchor)
                starts = starts[anchors_seen.level(lowest) > 0]
                hashes = run_hashes(found.hashes, starts, starts + window)
                check = run_hashes(mix(found.hashes, 1), starts, starts + window) >> np.uint64(48)
                row = found.row[starts]
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(check.astype(np.int32)),
                                       part.column("doc_id").take(pa.array(row)), part.column("row_key").take(pa.array(row)),
                                       pa.array((starts - found.first[row]).astype(np.int32))],
                                      ["window", "check", "doc_id", "row_key", "start"])

    # There is a row for each window, so hashes are as short as they can be. `row_key` tells rows with the same id apart.
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), _row_key().alias("row_key"), "text")
    return keyed.mapInArrow(find, "window long, check int, doc_id long, row_key int, start int")


def _without(texts: pa.Array, starts: pa.Array, copied: pa.Array, window: int) -> pa.Array:
    """Each text without the words of the windows that start at `starts`, of all windows if it is copied, and both word counts."""
    out = []
    for text, covered, whole in zip(texts, starts, copied.to_pylist()):
        raw, bounds = text_bytes(pa.array([text.as_py()], pa.string()))
        begin, end = word_bounds(raw, bounds)
        if whole:
            at = np.arange(len(begin) - window + 1)
        else:
            at = np.sort(covered.values.to_numpy()) if covered.is_valid else np.zeros(0, int)
        if not len(at):
            out.append((text.as_py(), len(begin), 0))
            continue
        depth = np.zeros(len(begin) + 1, np.int64)
        depth[at] += 1
        depth[at + window] -= 1
        gone = np.cumsum(depth)[:-1] > 0
        edge = np.flatnonzero(np.diff(np.r_[False, gone, False]))
        kept = np.r_[0, np.c_[begin[edge[::2]], end[edge[1::2] - 1]].ravel(), len(raw)].reshape(-1, 2)
        data = raw.tobytes()
        out.append((b"".join(data[a:b] for a, b in kept).decode(), len(begin), int(gone.sum())))
    names = ["text", "n_words", "n_removed"]
    columns = zip(*out) if out else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names)


def _with_first_copy(docs: DataFrame) -> DataFrame:
    """Add `_copied`: whether a document with a smaller id has exactly the same text.

    Such a document repeats the other from its first window to its last, so its windows need not be counted.
    """
    key = [F.xxhash64(F.lit(salt), "text") for salt in (1, 2)]
    own = F.coalesce("doc_id", F.lit(NO_ID))
    copies = (docs.where("text is not null").select(key[0].alias("_k1"), key[1].alias("_k2"), own.alias("_own"))
              .groupBy("_k1", "_k2").agg(F.min("_own").alias("_first"), F.max("_own").alias("_last")).where("_first < _last").drop("_last"))
    copies = stored(copies, "copied-texts")
    return (docs.join(copies, (key[0] == F.col("_k1")) & (key[1] == F.col("_k2")), "left")
            .withColumn("_copied", F.coalesce(own > F.col("_first"), F.lit(False))).drop("_k1", "_k2", "_first"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """`docs` with repeated passages cut from `text`, plus `n_words` (before) and `n_removed`.

    All other text stays as it is, with its white space. A null text has no words and stays
    null. Rows with the same `doc_id` do not repeat each other; rows without an id count as
    the latest. Columns named `n_words` or `n_removed` are replaced.
    """
    docs = _with_first_copy(docs)
    alone = docs.where("not _copied")
    seen = sketch(alone.select("text"), _anchor_hashes(window, anchor), SKETCH_BITS)
    found = _windows(alone, seen, window, anchor)
    first = (found.groupBy("window", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    # Stored, so that the join below can broadcast it, or else split a passage that very many documents share.
    first = stored(first, "repeated-windows")
    covered = (found.join(first, ["window", "check"]).where("doc_id > first")
               .groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).agg(F.collect_set("start").alias("_starts")))
    cut = F.arrow_udf(lambda texts, starts, copied: _without(texts, starts, copied, window),
                      "struct<text:string,n_words:long,n_removed:long>").asNondeterministic()
    return (docs.withColumn("_row", _row_key())
            .join(covered, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_id")) & (F.col("_row") == F.col("_key")), "left")
            .withColumn("_cut", cut("text", "_starts", "_copied"))
            .withColumns({name: F.col(f"_cut.{name}") for name in ("text", "n_words", "n_removed")})
            .drop("_row", "_id", "_key", "_starts", "_copied", "_cut"))

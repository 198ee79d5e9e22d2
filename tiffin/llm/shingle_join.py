"""Documents whose word-shingle sets have a Jaccard similarity of at least a given percentage.

1. Documents with equal sets form one class; only classes are compared.
2. The shingles of a set are dealt into a few more parts than two similar sets have different
   shingles. So similar sets have a whole part in common, which unrelated sets hardly ever do.
   Classes with a common part come into one search group, and only their sets are kept.
3. In a group, each set asks for all sets that contain at least T of its shingles. The
   inverted lists of most shingles are merged by counting. The few longest lists are left
   out and only probed, by binary search, for sets that can still reach T (DivideSkip).
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import components
from tiffin.llm.hashing import mix, run_hashes, shingles, slices, words
from tiffin.llm.sketch import Sketch, sketch
from tiffin.llm.tables import in_small_batches, stored

# Hashes of common parts are compared in 2**SHARE_BITS separate shares.
SHARE_BITS = 10
# Hashes a task gathers before it deals them out.
GATHERED = 500_000
# Bytes that a hash or a class takes on its way. Two that become equal only cost a needless comparison.
PACKED = 5
# Size of the sketch of classes to compare.
CLASS_BITS = 24
# Shingles that one side of a search holds at most, unless a single set is larger.
BLOCK_SHINGLES = 2_000_000
# Weight of a binary probe against one merged entry, for choosing how many lists to leave out.
PROBE_WEIGHT = 1.0


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of every text with words, each shingle as 61 bits.

    Words are compared with A-Z lower-cased. A text of fewer than `size` words is one shingle.
    """
    for start, length in slices(texts):
        found = words(texts.slice(start, length), lower=True)
        counts = np.diff(found.first)
        _, hashes = shingles(found, size)
        ends = np.cumsum(np.maximum(counts - size + 1, 0))
        short = np.flatnonzero((counts > 0) & (counts < size))
        whole = dict(zip(short.tolist(), run_hashes(found.hashes, found.first[short], found.first[short + 1])))
        for row in np.flatnonzero(counts).tolist():
            own = hashes[ends[row - 1] if row else 0:ends[row]] if row not in whole else np.array([whole[row]])
            yield start + row, np.unique(own >> np.uint64(3))


def needed(size: int, percent: int) -> int:
    """The least overlap of a set of `size` shingles with any similar set."""
    return -(-percent * size // 100)


def _digests(docs: DataFrame, size: int) -> DataFrame:
    """row_key, n_shingles and set_key of every document with words; equal sets have equal keys."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, len(own), _set_key(own)) for row, own in shingle_sets(batch.column("text"), size)]
            rows, sizes, keys = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch.column("row_key").take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()),
                                   pa.array(keys, pa.string())], ["row_key", "n_shingles", "set_key"])

    return in_small_batches(docs).mapInArrow(find, "row_key long, n_shingles long, set_key string")


def _set_key(own: np.ndarray) -> str:
    return hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest()


@lru_cache(maxsize=8)
def size_bounds(percent: int) -> list[int]:
    """Where each range of set sizes starts. Similar sets have sizes of the same range or of neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(100 * bounds[-1] // percent + 1)
    return bounds


def part_hashes(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two similar sets that are not equal share at least one.

    A set is compared with its own range of sizes and with either neighbour, so it is dealt out
    twice. With at most `most` different shingles, `spare` + 1 parts or more are the same in both
    sets. Parts of fewer than two shingles tell little and are left out. A set with more of them
    than `spare` also gives its lowest shingles, of which similar sets share one.
    """
    bounds, found, sparse = size_bounds(percent), [], False
    level = bisect_right(bounds, len(own)) - 1
    mixed = mix(own)
    for low in range(max(0, level - 1), level + 1):
        most = (100 - percent) * (bounds[low + 1] + bounds[low + 2] - 2) // (100 + percent)
        spare = (most + 1) // 4
        parts = most + 1 + spare
        part = (own >> np.uint64(29)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        full = np.diff(first, append=len(own)) > 1
        found.append(np.add.reduceat(mixed, first)[full])
        sparse |= parts - np.count_nonzero(full) > spare
    if sparse:
        found.append(mixed[:len(own) - needed(len(own), percent) + 1])
    return mix(np.concatenate(found), 1)


def _packed(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PACKED].tobytes()


def _unpacked(parts: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, PACKED)
    return np.pad(raw, ((0, 0), (0, 8 - PACKED))).view("<u8").ravel()


def _class(set_key: str) -> int:
    """The number that stands for a set while search groups are formed."""
    return int(set_key[:2 * PACKED], 16)


def _common_parts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between classes, enough to join all that have a part in common."""
    def deal(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate([*found.values(), np.zeros(0, np.uint64)])
        owners = np.repeat(np.array(list(found), np.uint64), [len(h) for h in found.values()])
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        share = (hashes >> np.uint64(64 - SHARE_BITS)).astype(np.int32)
        used = np.unique(share)
        cuts = list(zip(np.searchsorted(share, used), np.searchsorted(share, used, "right")))
        return pa.record_batch([pa.array(used, pa.int32()), pa.array([_packed(hashes[a:b]) for a, b in cuts], pa.binary()),
                                pa.array([_packed(owners[a:b]) for a, b in cuts], pa.binary())], ["share", "hashes", "owners"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        gathered = 0
        for batch in batches:
            for _, own in shingle_sets(batch.column("text"), size):
                if (owner := _class(_set_key(own))) not in found:
                    found[owner] = part_hashes(own, percent)
                    gathered += len(found[owner])
                if gathered >= GATHERED:
                    yield deal(found)
                    found, gathered = {}, 0
        yield deal(found)

    def link(share: pa.Table) -> pa.Table:
        hashes, owners = (_unpacked(share[c].to_pylist()) for c in ("hashes", "owners"))
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order].astype(np.int64)
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        least = owners[first][np.cumsum(first) - 1]
        linked = np.unique(np.stack([owners, least], 1)[owners != least], axis=0)
        return pa.table({"a": linked[:, 0], "b": linked[:, 1]})

    dealt = in_small_batches(docs).mapInArrow(find, "share int, hashes binary, owners binary")
    return dealt.groupBy("share").applyInArrow(link, "a long, b long")


def _sets(docs: DataFrame, wanted: Sketch, size: int) -> DataFrame:
    """row_key and shingle set of the `wanted` documents, and of a few others."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.level(batch.column("row_key").to_numpy().view(np.uint64)) > 0))
            found = list(shingle_sets(batch.column("text"), size))
            yield pa.record_batch([batch.column("row_key").take(pa.array([row for row, _ in found], pa.int64())),
                                   pa.array([own.tobytes() for _, own in found], pa.binary())], ["row_key", "shingles"])

    return in_small_batches(docs).mapInArrow(find, "row_key long, shingles binary")


def similar(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of `left`, the positions of similar sets in `right`, or of earlier ones in `left`."""
    index = left if right is None else right
    sizes = np.array([len(s) for s in index])
    owner, values = np.repeat(np.arange(len(index)), sizes), np.concatenate(index)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    for i, own in enumerate(left):
        begin, end = np.searchsorted(values, own), np.searchsorted(values, own, "right")
        long_first = np.argsort(begin - end, kind="stable")
        begin, end = begin[long_first], end[long_first]
        least = needed(len(own), percent)
        longest = max(1, int(end[0] - begin[0]))
        left_out = int(least / (PROBE_WEIGHT * np.log2(longest) + 1)) if longest > 1 else 0
        left_out = min(left_out, least - 1)
        short = np.concatenate([owner[a:b] for a, b in zip(begin[left_out:], end[left_out:])])
        shared = np.bincount(short, minlength=len(index))
        found = np.flatnonzero(shared >= least - left_out)
        if right is None:
            found = found[found < i]
        shared = shared[found]
        for a, b in zip(begin[:left_out], end[:left_out]):
            entries = owner[a:b]
            at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            shared = shared + (entries[at] == found)
        yield i, found[100 * shared >= percent * (len(own) + sizes[found] - shared)]


def spanning_links(keys: list[str], others: list[str] | None, found: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[str, str]]:
    """Enough of the links found to join the same sets."""
    offset = 0 if others is None else len(keys)
    group = np.arange(len(keys) + len(others or []))
    for i, partners in found:
        for root in np.unique(group[partners + offset]):
            if root != group[i]:
                partner = int(partners[np.flatnonzero(group[partners + offset] == root)[0]])
                yield keys[i], (keys if others is None else others)[partner]
                group[group == root] = group[i]


def _search(classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of the same search group.

    A large group is dealt into blocks, and each pair of blocks is searched on its own. The
    pairs have one key each, so that Spark does not keep all pairs of a group in one task.
    """
    blocks = classes.groupBy("search").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("n"))
    dealt = (classes.join(blocks.where("n > 1").drop("n"), "search")
             .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("search", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "set_key", "shingles")
             .withColumn("pair", F.concat_ws("/", "search", "low", "high")))

    def search(group: pa.Table) -> pa.Table:
        block, key = group["block"].to_numpy(), group["set_key"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        low = [i for i in range(len(key)) if block[i] == group["low"][0].as_py()]
        high = [i for i in range(len(key)) if block[i] != group["low"][0].as_py()]
        apart = group["low"][0] != group["high"][0]
        links = []
        if low and (high or not apart):
            keys, others = [key[i] for i in low], [key[i] for i in high] if apart else None
            found = similar([sets[i] for i in low], [sets[i] for i in high] if apart else None, percent)
            links = list(spanning_links(keys, others, found))
        return pa.table({"a": pa.array([a for a, _ in links], pa.string()), "b": pa.array([b for _, b in links], pa.string())})

    return dealt.groupBy("pair").applyInArrow(search, "a string, b string")


def near_duplicates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: row_key, doc_id, n_shingles, component_id and `kept`.

    `component_id` is the smallest doc_id among documents joined by links, the document's own
    included. `kept` is true for one row of each component: the one with that id. Documents
    without words, or with a null text, have no shingles, link with nothing and are kept.
    `row_key` is a hash of id and text; rows equal in both count as copies of each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    texts = keyed.select("row_key", "text")
    digests = stored(_digests(texts, size), "shingle-sets")
    groups = components(_common_parts(texts, size, percent))
    groups = groups.union(groups.select("root", "root").distinct())
    number = F.conv(F.substring("set_key", 1, 2 * PACKED), 16, 10).cast("long")
    classes = stored(digests.join(groups, number == F.col("node")).groupBy("set_key")
                     .agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"), F.first("root").alias("search")), "shingle-classes")

    def twice(batch: pa.RecordBatch) -> Iterator[np.ndarray]:  # the sketch tells what occurs more than once
        yield np.repeat(batch.column("row_key").to_numpy().view(np.uint64), 2)

    sets = _sets(texts, sketch(classes.select("row_key"), twice, CLASS_BITS), size)
    grouped = stored(classes.join(sets, "row_key").dropDuplicates(["row_key"]).select("search", "set_key", "n_shingles", "shingles"), "shingle-classes")
    linked = components(_search(grouped, percent))

    rows = keyed.select("doc_id", "row_key").join(digests.distinct(), "row_key", "left")
    joined = rows.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
    joined = joined.withColumn("_group", F.coalesce("root", "set_key", F.col("row_key").cast("string")))
    # Stored, so that the join below can broadcast it, or else split a group with very many copies.
    smallest = stored(joined.groupBy("_group")
                      .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("_least"), F.count("*").alias("_rows"))
                      .where("_rows > 1").drop("_rows"), "shared-groups")
    alone = F.col("_least").isNull()
    return (joined.join(smallest, "_group", "left")
            .select("row_key", "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("_least.doc_id")).alias("component_id"),
                    (alone | (F.col("row_key") == F.col("_least.row_key"))).alias("kept")))


def keep_one_of_each(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, its columns unchanged.

    The document with the smallest id stays. Rows equal in id and text leave one row. Every
    document without words stays.
    """
    keep = near_duplicates(docs, size, percent).where("kept").select(F.col("row_key").alias("_kept")).distinct()
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(keep, F.col("_row") == F.col("_kept"), "left_semi")
    return rows.dropDuplicates(["_row"]).drop("_row")

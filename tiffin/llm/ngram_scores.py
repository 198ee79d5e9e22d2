"""Language-model scores of documents by stupid backoff, with the rest of the corpus as the model.

The score of a word after its context is the share of the context's occurrences that the
word follows. If that run of words stands nowhere else, the context is cut by one word at a
cost of BACKOFF. A document's own n-grams do not count for it, so copying itself wins nothing.

Documents are dealt into chunks. Each chunk explodes into its distinct n-grams and their
counts, packed by range of their hash. Each range is added up over all chunks, which gives
the count table of that range, and joined back to the n-grams that every chunk sent. What
the other chunks count returns to each chunk, where the scores of the words are summed per
document. Frequent n-grams cost one entry per chunk, however many documents have them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.hashing import Words, mix, shingles, words
from tiffin.llm.mixing import word_count

ORDER = 3
BACKOFF = 0.4
CHUNK_WORDS = 1_000_000
# What a word counts that no other document has.
UNSEEN = 0.5


def _grams(found: Words, order: int) -> list[np.ndarray]:
    """For n = 1 to `order`, the hash of the n-gram that starts at each word; 0 where the text ends before."""
    out = []
    for n in range(1, order + 1):
        hashes = np.zeros(len(found.hashes), np.uint64)
        starts, runs = shingles(found, n)
        hashes[starts] = mix(runs, n) | np.uint64(1)
        out.append(hashes)
    return out


def _distinct(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(np.concatenate(grams), return_counts=True)
    return (keys[1:], counts[1:]) if len(keys) and keys[0] == 0 else (keys, counts)


def _packed(values: np.ndarray) -> bytes:
    """Integers compressed with the first bytes of all, then the second bytes and so on: small ones take little."""
    raw = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, count = np.dtype(kind).itemsize, int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], size * count, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def word_scores(found: Words, total_words: int, order: int, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Natural logarithm of every word's score, given the corpus counts of all n-grams of the chunk."""
    size = np.diff(found.first)[found.row]
    others = []
    for hashes in _grams(found, order):
        own_key = mix(hashes ^ mix(found.row.astype(np.uint64), 1))  # n-gram within its document
        _, inverse, own = np.unique(own_key, return_inverse=True, return_counts=True)
        place = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
        others.append(np.where(hashes > 0, totals[place] - own[inverse], 0))
    share = np.log(np.maximum(others[0], UNSEEN) / np.maximum(total_words - size, 1))
    at = np.arange(len(share)) - found.first[found.row]
    for n in range(2, order + 1):
        # A longer run replaces the score of the shorter one where it stands elsewhere too.
        long_enough = np.flatnonzero(at >= n - 1)
        start = long_enough - (n - 1)
        run, context = others[n - 1][start], others[n - 2][start]
        backed_off = share[long_enough] + np.log(BACKOFF)
        share[long_enough] = np.where(run > 0, np.log(np.maximum(run, 1) / np.maximum(context, 1)), backed_off)
    return share


def score(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (the sum over its words) and mean_log_score.

    Words are compared with A-Z lower-cased. A null text or one without words has log_score 0
    and a null mean. Repeated rows are documents of their own and vouch for each other.
    """
    total = int(docs.agg(F.sum(word_count())).first()[0] or 0)
    chunks = total // CHUNK_WORDS + 1
    ranges = max(1, (chunks - 1).bit_length())
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))

    def explode(chunk: pa.Table) -> pa.Table:
        keys, counts = _distinct(_grams(words(chunk["text"].combine_chunks(), lower=True), order))
        part = (keys >> np.uint64(64 - ranges)).astype(np.int64)
        at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, int)
        ends = [*at[1:], len(part)]
        return pa.table({"part": pa.array(part[at]), "chunk": pa.array(np.full(len(at), chunk["chunk"][0].as_py())),
                         "grams": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(at, ends)], pa.binary()),
                         "counts": pa.array([_packed(counts[a:b].astype(np.uint32)) for a, b in zip(at, ends)], pa.binary())})

    def add_up(part: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpacked(g, np.uint64), dtype=np.uint64) for g in part["grams"].to_pylist()]
        keys, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.concatenate([_unpacked(c, np.uint32) for c in part["counts"].to_pylist()])
        others = np.bincount(inverse, counts, len(keys)).astype(np.int64)[inverse] - counts
        ends = np.cumsum([0, *map(len, grams)])
        return pa.table({"part": part["part"], "chunk": part["chunk"],
                         "others": pa.array([_packed(others[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    def sum_up(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        found = words(chunk["text"].combine_chunks(), lower=True)
        keys, counts = _distinct(_grams(found, order))
        others = [_unpacked(o, np.int64) for o in counted.sort_by("part")["others"].to_pylist()]
        totals = counts + np.concatenate([np.zeros(0, np.int64), *others])
        scores = word_scores(found, total, order, keys, totals) if len(found.hashes) else np.zeros(0)
        return pa.table({"doc_id": chunk["doc_id"], "n_words": pa.array(np.diff(found.first).astype(np.int64)),
                         "log_score": pa.array(np.bincount(found.row, scores, len(chunk)).astype(np.float64))})

    exploded = dealt.groupBy("chunk").applyInArrow(explode, "part long, chunk long, grams binary, counts binary")
    counted = exploded.groupBy("part").applyInArrow(add_up, "part long, chunk long, others binary")
    scored = (dealt.groupBy("chunk").cogroup(counted.groupBy("chunk"))
              .applyInArrow(sum_up, "doc_id long, n_words long, log_score double"))
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))

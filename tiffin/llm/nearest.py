"""Approximate nearest neighbours by inner product, through multi-index hashing.

Vectors become binary codes: signs after rotations learned from a sample so that the signs
lose little. Each byte of the code has its own index. If two codes differ in at most r of
their bits, some byte differs in at most r / bytes bits; so looking up near values of each
byte finds every code within r. Those are ranked by the exact inner product. The sample
also sets r: nearly all true neighbours in it lie within.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.vectors import matrix, sample, usable

# The rotations and the radius are learned from about this many vectors; all vectors are indexed.
SAMPLE = 4000
ROTATIONS = 4
WITHIN_RADIUS = 0.99
# Vectors in one index and queries that one task puts to it. Larger blocks move less data.
INDEX_ROWS = 16_384
QUERY_ROWS = 4096

# In how many bits two bytes differ.
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Coder:
    """Learned binary codes. Shorter vectors get the missing length as one more component, so
    that a small angle means a large inner product."""

    def __init__(self, known: np.ndarray, longest: float, k: int, rotations: int = ROTATIONS):
        rng = np.random.default_rng(0)
        self.longest = longest
        full = self._lengthened(known)
        self.centre = full.mean(axis=0)
        centred = full - self.centre
        self.rotations = []
        for _ in range(rotations):
            turn = np.linalg.qr(rng.standard_normal((full.shape[1],) * 2))[0]
            for _ in range(15):  # turn the data towards its signs, then the signs towards the data
                u, _, v = np.linalg.svd(np.sign(centred @ turn).T @ centred)
                turn = (u @ v).T
            self.rotations.append(turn)
        codes, asked, tries = self.codes(known), self.codes(known, query=True), range(0, len(known), max(1, len(known) // 200))
        apart = []
        for i in tries:
            score = known @ known[i]
            score[i] = -np.inf
            near = np.argsort(-score)[:min(k, len(known) - 1)]
            apart.extend(np.bitwise_count(codes[near] ^ asked[i]).sum(axis=1))
        self.radius = int(np.quantile(apart, WITHIN_RADIUS)) if apart else 8 * codes.shape[1]

    def _lengthened(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.c_[vectors, rest]

    def codes(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        if query:  # only a query's direction matters
            vectors = vectors * (self.longest / np.linalg.norm(vectors, axis=1, keepdims=True))
        centred = self._lengthened(vectors, query) - self.centre
        return np.packbits(np.hstack([centred @ turn > 0 for turn in self.rotations]), axis=1)


class Index:
    """For each value of each byte of the codes, the rows whose byte is near it.

    The rows are kept as bits, merged over all near values when a limit is first asked for, so
    that a query reads one entry for each byte of its code.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = self._as_words(codes)
        self.near: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def _as_words(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)

    def _rows_near(self, byte: int, limit: int) -> np.ndarray:
        if (byte, limit) not in self.near:
            self.near[byte, limit] = np.packbits((_APART <= limit)[:, self.codes[:, byte]], axis=1)
        return self.near[byte, limit]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from `code` in at most `radius` bits."""
        per_byte, rest = divmod(radius, len(code))
        found = np.zeros(-(-len(self.codes) // 8), np.uint8)
        for j, value in enumerate(code):
            # Were every byte beyond its own limit, the sum would be beyond the radius.
            found |= self._rows_near(j, per_byte if j <= rest else per_byte - 1)[value]
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return rows[np.bitwise_count(self.words[rows] ^ self._as_words(code[None])).sum(axis=1) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` rows of `vectors` found with the largest inner product for each row of `queries`.

    Both have vec_id and embedding. Gives query_id, rank from 1, vec_id and score; ties go to
    the smaller vec_id, and a query never finds its own id. Rows without an id and vectors
    that are null, zero or not finite take no part. With fewer than `k` others, all are given.
    """
    vectors = vectors.where("vec_id is not null").where(usable("embedding")).select("vec_id", "embedding")
    queries = queries.where("vec_id is not null").where(usable("embedding")).select("vec_id", "embedding")
    schema = "query_id long, vec_id long, score double"
    # Equal vectors are drawn together, so a very common one must count once.
    known = sample(vectors.select("embedding").distinct(), "embedding", SAMPLE)
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()[0]
    if longest is None or len(known) == 0:
        known, longest = np.eye(2), 1.0
    coder = Coder(known, longest, k)
    blocks, parts = vectors.count() // INDEX_ROWS + 1, queries.count() // QUERY_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "part": every(parts)})
    asked = queries.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), "block": every(blocks)})

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(rows) and len(wanted):
            ids, own, vectors_, asked_ = rows["vec_id"].to_numpy(), wanted["vec_id"].to_numpy(), matrix(rows["embedding"]), matrix(wanted["embedding"])
            index = Index(coder.codes(vectors_))
            for query, vector, code in zip(own, asked_, coder.codes(asked_, query=True)):
                radius, found = coder.radius, np.zeros(0, int)
                others = int((ids != query).sum())
                while len(found) < min(k, others):  # widen until there are enough
                    found = index.within(code, radius)
                    found = found[ids[found] != query]
                    radius += 8
                score = vectors_[found] @ vector
                if len(found) > k:  # the k-th largest score and its ties
                    least = np.partition(score, -k)[-k]
                    found, score = found[score >= least], score[score >= least]
                best = np.lexsort((ids[found], -score))[:k]
                for column, values in zip(out, (np.full(len(best), query), ids[found][best], score[best])):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table({name: np.concatenate([np.zeros(0, kind), *column]).astype(kind)
                         for name, kind, column in zip(("query_id", "vec_id", "score"), kinds, out)})

    found = dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

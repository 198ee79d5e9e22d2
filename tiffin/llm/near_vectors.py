"""Pairs of embeddings with a cosine above a threshold, through a subspace pigeonhole join.

For unit vectors the cosine bounds the squared distance. Rotated vectors are split into
blocks of coordinates, and the allowed distance is dealt to the blocks in proportion to
their share of the variance. A close pair must keep to the budget of at least one block, so
each block is range-joined by itself: vectors are laid in stripes as wide as the budget
allows, and only the same and neighbouring stripes meet. Every pair found is checked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import components
from tiffin.llm.shingle_join import spanning_links
from tiffin.llm.tables import stored
from tiffin.llm.vectors import matrix, sample, usable

SAMPLE = 4000
BLOCKS = 4
# Vectors of one stripe that one side of a task holds; larger stripes are dealt to more tasks.
TILE = 4096
# Rows compared with a tile at once.
ROWS = 256


def rotation(known: np.ndarray, blocks: int) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Axes of the data's variance dealt evenly to blocks, the blocks, and their shares of the variance."""
    width = known.shape[1]
    blocks = min(blocks, width)
    variance, axes = np.linalg.eigh(known.T @ known / max(1, len(known)))
    dealt = [np.arange(width)[::-1][b::blocks] for b in range(blocks)]
    ends = np.cumsum([0, *map(len, dealt)])
    share = np.array([variance[d].sum() + 1e-6 for d in dealt])
    return axes[:, np.concatenate(dealt)], [slice(a, b) for a, b in zip(ends[:-1], ends[1:])], share / share.sum()


def close_groups(vectors: DataFrame, cosine: float) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine is at least `cosine`. `n_links`
    counts the other rows linked directly, `component_id` is the smallest vec_id reachable,
    the own one included, and `kept` tells whether they are equal. Rows with a null label and
    vectors that are null, zero or not finite link with nothing. Equal vectors are compared once.
    """
    salted = [F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in (1, 2)]
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "key", F.when(usable("embedding") & F.col("label").isNotNull(), F.concat(*salted)))
    classes = rows.where("key is not null").groupBy("key").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    known = sample(classes, "embedding", SAMPLE)
    known = known / np.linalg.norm(known, axis=1, keepdims=True) if len(known) else np.eye(2)
    axes, parts, share = rotation(known, BLOCKS)
    budget = (2 - 2 * cosine + 1e-9) * share
    widths = np.sqrt(budget) * (1 + 1e-9)

    def turn(batches):
        for batch in batches:
            unit = matrix(pa.chunked_array([batch.column("embedding")])) if len(batch) else np.zeros((0, len(axes)))
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True) @ axes
            stripes = np.stack([np.floor(unit[:, part.start] / width) for part, width in zip(parts, widths)], axis=1).astype(np.int64)
            yield pa.record_batch([batch.column("key"), batch.column("label").cast(pa.string()), batch.column("copies"),
                                   pa.array(list(stripes), pa.list_(pa.int64())), pa.array(list(unit), pa.list_(pa.float64()))],
                                  ["key", "label", "copies", "stripes", "unit"])

    turned = stored(classes.select("key", F.col("label").cast("string").alias("label"), "copies", "embedding").mapInArrow(
        turn, "key string, label string, copies long, stripes array<long>, unit array<double>"), "turned-vectors")
    placed = turned.select("*", F.posexplode("stripes").alias("block", "stripe")).drop("stripes")
    sizes = placed.groupBy("label", "block", "stripe").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    after = sizes.select("label", "block", (F.col("stripe") - 1).alias("stripe"), F.col("tiles").alias("tiles_after"))
    before = sizes.select("label", "block", (F.col("stripe") + 1).alias("stripe"), F.col("tiles").alias("tiles_before"))
    at = ["label", "block", "stripe"]
    placed = (placed.join(sizes, at).join(after, at, "left").join(before, at, "left")
              .withColumn("tile", F.pmod(F.xxhash64("key"), "tiles").cast("int")))
    tiles = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    # A meeting is (stripe, lower side's tile, upper side's tile, whether the upper side is the next stripe).
    meeting = lambda stripe, low, high, crossed, upper: F.struct(
        stripe.alias("at"), low.alias("low"), high.alias("high"), F.lit(crossed).alias("crossed"), upper.alias("upper"))
    tile, stripe = F.col("tile"), F.col("stripe")
    meetings = F.concat(
        F.transform(tiles("tiles"), lambda t: meeting(stripe, F.least(t, tile), F.greatest(t, tile), False, tile > t)),
        F.coalesce(F.transform(tiles("tiles_after"), lambda t: meeting(stripe, tile, t, True, F.lit(False))), F.array()),
        F.coalesce(F.transform(tiles("tiles_before"), lambda t: meeting(stripe - 1, t, tile, True, F.lit(True))), F.array()))
    met = placed.select("label", "block", "key", "copies", "unit", F.explode(meetings).alias("m")).select("label", "block", "key", "copies", "unit", "m.*")

    def compare(group: pa.Table) -> pa.Table:
        block, upper = group["block"][0].as_py(), group["upper"].to_numpy()
        alone = not group["crossed"][0].as_py() and group["low"][0] == group["high"][0]
        low, high = np.flatnonzero(~upper), np.flatnonzero(upper)
        high = low if alone else high
        keys, copies, unit = group["key"].to_pylist(), group["copies"].to_numpy(), matrix(group["unit"])
        links, edges = np.zeros(len(keys), np.int64), []
        part = parts[block]

        def found():
            right = unit[high]
            norm = (right[:, part] ** 2).sum(axis=1)
            for start in range(0, len(low), ROWS):
                left = unit[low[start:start + ROWS]]
                apart = (left[:, part] ** 2).sum(axis=1)[:, None] + norm - 2 * left[:, part] @ right[:, part].T
                i, j = np.nonzero(apart <= budget[block] + 1e-9)
                if alone:
                    i, j = i[j < i + start], j[j < i + start]
                for step in range(0, len(i), 1 << 16):
                    a, b = i[step:step + (1 << 16)], j[step:step + (1 << 16)]
                    square = (left[a] - right[b]) ** 2
                    within = [square[:, p].sum(axis=1) <= limit for p, limit in zip(parts[:block + 1], budget)]
                    # A pair within the budget of an earlier block is counted there.
                    good = within[block] & ~np.any(within[:block], axis=0) & ((left[a] * right[b]).sum(axis=1) >= cosine)
                    a, b = a[good] + start, b[good]
                    np.add.at(links, low[a], copies[high[b]])
                    np.add.at(links, high[b], copies[low[a]])
                    for row in np.unique(a):
                        yield int(row), b[a == row]

        edges = list(spanning_links([keys[i] for i in low], None if alone else [keys[i] for i in high], found()))
        linked = np.flatnonzero(links)
        return pa.table({"a": pa.array([keys[i] for i in linked] + [a for a, _ in edges], pa.string()),
                         "b": pa.array([None] * len(linked) + [b for _, b in edges], pa.string()),
                         "links": pa.array([*links[linked].tolist(), *[0] * len(edges)], pa.int64())})

    found = stored(met.groupBy("label", "block", "at", "low", "high", "crossed").applyInArrow(compare, "a string, b string, links long"), "vector-links")
    links = found.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    roots = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    counted = turned.select("key", "copies").join(links, "key", "left").join(roots, "key", "left")
    joined = rows.select("vec_id", "key").join(counted, "key", "left").withColumn("_group", F.coalesce("root", "key"))
    smallest = joined.where("_group is not null").groupBy("_group").agg(F.min("vec_id").alias("_least"))
    own = F.when(F.col("_group").isNull(), F.col("vec_id")).otherwise(F.col("_least"))
    return joined.join(smallest, "_group", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        own.alias("component_id"), F.coalesce(F.col("vec_id") == own, F.lit(False)).alias("kept"))

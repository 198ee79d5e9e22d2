"""Shards of a table by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. No table of ranges is
kept, and if a shard is appended, just the share of rows that it should hold moves, all of it
into the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.sizing import dense_rank_in_order

# Parts of a shard that are numbered apart. Each fits one task up to shards of billions of rows.
PARTS = 1024


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.

    A key moves only when the number of shards passes one of its jumps. The next jump after
    shard b is at (b + 1) / r for a random r in (0, 1], drawn from the key.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        # The generator's factor; its upper 31 bits give r.
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = ((state[moving] >> np.uint64(33)).astype(np.float64) + 1) / 2**31
        following = ((shard[moving] + 1) / share).astype(np.int64)
        moving, following = moving[following < shards], following[following < shards]
        shard[moving] = following
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key of any type. Null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    place = F.arrow_udf(lambda keys: pa.array(jump(keys.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32()), "int")
    return place(F.xxhash64(key))


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `slot`, which numbers the rows of each `shard` from 0 without gaps.

    The order follows from a hash of the `order` columns, so reruns agree and neighbours in the
    table are spread. Rows equal in all of them are interchangeable. A shard is numbered in
    parts, so no task holds a whole shard.
    """
    hashed = rows.withColumn("_place", F.xxhash64(*order)).withColumn("_part", F.pmod("_place", F.lit(PARTS)))
    ranked = dense_rank_in_order(hashed, ["shard"], "_part", ["_place", *order], "slot")
    return ranked.withColumn("slot", F.col("slot") - 1).drop("_place", "_part")


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write rows that have a `shard` and a `slot` to a new `folder`, one subfolder per shard, in order of slots."""
    shards = F.col("shard"), F.floor(F.col("slot") / 1_000_000)
    rows.repartition(*shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)

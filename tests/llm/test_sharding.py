"""Shards by key: growth moves rows into the new shard only, and slots have no gaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tiffin.llm.sharding import jump, shard_of, with_slots, write_shards


def plain_jump(key: int, shards: int) -> int:
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_equals_a_plain_loop_and_moves_only_into_new_shards():
    keys = np.random.default_rng(3).integers(0, 2**64, 20_000, np.uint64)
    before = jump(keys, 1)
    assert (before == 0).all()
    for shards in range(2, 40):
        after = jump(keys, shards)
        moved = after != before
        assert (after[moved] == shards - 1).all() and abs(moved.mean() * shards - 1) < 0.2
        assert np.bincount(after, minlength=shards).min() > 0.7 * len(keys) / shards
        before = after
    assert before[:500].tolist() == [plain_jump(int(k), 39) for k in keys[:500]]


def test_slots_number_each_shard_and_files_keep_them(spark, tmp_path):
    # One key holds a third of the rows; some rows are equal, one has no key.
    rows = [(7 if i % 3 == 0 else i, i // 2, "x") for i in range(900)] + [(None, 0, "y")] + [(5, 5, "z")] * 3
    table = spark.createDataFrame(rows, "key long, value long, slot string").repartition(7)
    placed = with_slots(table.withColumn("shard", shard_of(F.col("key"), 5)), ["key", "value"])
    found = placed.collect()
    assert len(found) == len(rows) and len({(r.shard, r.key) for r in found}) == len({r[0] for r in rows})
    for shard in range(5):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    write_shards(placed, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=0").count() == sum(r.shard == 0 for r in found)
    empty = table.limit(0).withColumn("shard", shard_of(F.col("key"), 5))
    assert with_slots(empty, ["key"]).count() == 0

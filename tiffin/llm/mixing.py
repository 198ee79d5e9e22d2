"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of about SLOT_WORDS words. Slot k takes the van der Corput point
of k and looks up which source's share of [0, 1) holds it, so every stretch of the mix has
nearly the target proportions. Each source's documents are shuffled into one long line and
cut into equal blocks, and the n-th slot of a source takes its n-th block. A source with a
target above its size starts again from the front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.sizing import dense_rank_in_order, exclusive_running_sum
from tiffin.llm.tables import WORD, stored

SLOT_WORDS = 10_000
MOST_REPEATS = 3
# Parts of one source's line that are summed apart, by hash, and cells of [0, 1) for the lookup.
SHARDS = 4096
CELLS = 1024


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, these weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cases = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source", cases.cast("double").alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Each source's target: its weighted share of all words, at most `most_repeats` times its size.

    What capped sources cannot take goes to the others by weight. In order of the room a
    source has per unit of weight, the first that is not filled sets the level for all after it.
    The windows see one row per source.
    """
    table = (sizes.withColumnRenamed("source", "_s").join(weights, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
             .withColumn("room", F.col("source_size") * F.lit(float(most_repeats))))
    every = Window.partitionBy()
    ordered = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    table = table.withColumn("_level", level)
    free = F.when(F.col("room") > F.col("_level") * F.col("weight"), F.struct(F.col("room") / F.col("weight"), F.col("_level").alias("level")))
    return (table.withColumn("_level", F.min(free).over(every)["level"])
            .withColumn("target", F.least("room", F.coalesce(F.col("_level") * F.col("weight"), F.col("room"))))
            .select("source", "source_size", "target"))


def schedule(plan: DataFrame, total_words: int) -> tuple[DataFrame, DataFrame]:
    """The place in the mix (`slot`) of the n-th slot (`rank`) of each source, and how many `slots` each has."""
    spark = plan.sparkSession
    upto = F.sum("target").over(Window.orderBy("number"))
    all_words = F.sum("target").over(Window.partitionBy())
    shares = (plan.where("target >= 1").withColumn("high", upto / all_words)
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0))))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    bits = F.bin("id")
    point = F.conv(F.reverse(bits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(bits))
    points = spark.range(total_words // SLOT_WORDS + 1).select(F.col("id").alias("slot"), point.alias("point"))
    drawn = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
             .where("point >= low and point < high").select("number", "slot"))
    # A source too small to be drawn still gets one slot, at the end.
    drawn = stored(drawn.union(shares.select("number", F.lit(total_words // SLOT_WORDS + 1))), "mix-slots")
    ranked = dense_rank_in_order(drawn.withColumn("stretch", F.floor(F.col("slot") / 65536)), ["number"], "stretch", ["slot"], "rank")
    # Stored, so that its size is known: joined by broadcast, a large source is not gathered in one task.
    counts = stored(drawn.groupBy("number").agg(F.count("*").alias("slots")), "mix-counts")
    return ranked.select("number", "slot", (F.col("rank") - 1).alias("rank")), counts


def _pieces(docs: DataFrame, weights: DataFrame | None) -> DataFrame:
    """The words (`part`) that each slot takes of each document in each round through its source.

    Documents that no slot takes have a row too, with `part` 0.
    """
    sized = stored(docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("row_key"), word_count().alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = targets(sizes, cycled_weights(sizes) if weights is None else weights)
    plan = stored(plan.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix-plan")
    total = int(plan.agg(F.sum("source_size")).first()[0] or 0)
    slots, counts = schedule(plan, total)
    taken_words = F.round("target").cast("long")

    lined = (sized.withColumnRenamed("source", "_s").join(plan, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
             .withColumn("shard", F.pmod(F.col("row_key"), F.lit(SHARDS))))
    lined = exclusive_running_sum(lined, ["number"], "shard", ["row_key"], "size", "start")
    rounds = F.when((F.col("size") > 0) & (F.col("target") >= 1), F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int")))
    placed = (lined.join(counts, "number", "left").withColumn("round", F.explode_outer(rounds))
              .withColumn("begin", F.col("start") + F.col("round") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), taken_words)))
    block = lambda at: F.floor(F.col(at) * F.col("slots") / F.col("target"))
    blocks = F.when(F.col("begin") < F.col("end"), F.sequence(F.greatest(block("begin") - 1, F.lit(0)), F.least(block("end") + 1, F.col("slots") - 1)))
    pieces = placed.withColumn("rank", F.explode_outer(blocks))
    bound = lambda rank: F.floor(rank * taken_words / F.col("slots"))
    overlap = F.least("end", bound(F.col("rank") + 1)) - F.greatest("begin", bound(F.col("rank")))
    return pieces.join(slots, ["number", "rank"], "left").withColumn("part", F.greatest(overlap, F.lit(0)))


def mix(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """What a mix as long as all documents takes of each document.

    One row per document: doc_id, row_key (a hash of id and text), size in words, source,
    source_size, target, taken (words, repeats counted) and first_slot. A null text has no
    words, and documents without words are never taken. A null source is a source of its own.
    The order within a source depends on the rows alone, so reruns agree. `weights` has one
    row (source, weight) per source; without it the sources weigh 1, 2, 3 in turn.
    """
    return (_pieces(docs, weights)
            .withColumn("copy", F.when(F.col("size") == 0, F.monotonically_increasing_id()))
            .groupBy("number", "start", "copy", "doc_id", "row_key", "size", "source", "source_size", "target")
            .agg(F.coalesce(F.sum("part"), F.lit(0)).cast("long").alias("taken"), F.min(F.when(F.col("part") > 0, F.col("slot"))).alias("first_slot"))
            .drop("number", "start", "copy"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents of the mix with their columns unchanged, each as often as the mix takes it.

    Documents stay whole: one that the mix takes in part is in or out by the nearer whole number.
    The rows are in the order of the mix, every copy at the first slot that takes of it, so each
    stretch of them has nearly the target proportions.
    """
    copies = (_pieces(docs, weights).where("part > 0").groupBy("number", "start", "round", "row_key", "size")
              .agg(F.sum("part").alias("taken"), F.min("slot").alias("slot")).where("2 * taken >= size")
              .groupBy(F.col("row_key").alias("_taken")).agg(F.collect_list("slot").alias("_slots")))
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(copies, F.col("_row") == F.col("_taken"))
    return (rows.dropDuplicates(["_row"]).withColumn("_slot", F.explode("_slots")).drop("_taken", "_slots")
            .orderBy("_slot", "_row").drop("_row", "_slot"))

"""Shards of nearly equal bytes that keep linked documents together.

Balanced label propagation. Documents with the same text are linked. Every
document starts in a shard given by a hash of its id. In each round a link group
prefers the shard that holds most of its bytes and still has room, and its
other members ask to move there. A shard lets in as many as its quota allows.
At last, shards above the mean hand documents to those below, unlinked ones
first, which evens out the sizes at little cost in cut links.

A group is never expanded into pairs nor gathered in a task: its bytes per
shard are summed before the shuffle, and a group of any size has one row per
shard. Quotas work on cells, the moves of a shard summed by a hash of the
document, so their tables have at most SHARDS * CELLS rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.llm.running import before
from glosaflow.llm.stored import stored

SHARDS = 16
ROUNDS = 5
CELLS = 4096
#: Room above the mean during the rounds, as a share of it; evening out removes it.
SLACK = 0.1


def _cell(seed: int, cells: int = CELLS) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(cells))


def _loads(placed: DataFrame, shards: int) -> DataFrame:
    """shard, bytes and mean bytes, a row for each shard."""
    every = placed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    sums = placed.groupBy("shard").agg(F.sum("size").alias("load"))
    return (every.join(F.broadcast(sums), "shard", "left").withColumn("load", F.coalesce("load", F.lit(0)))
            .withColumn("mean", F.sum("load").over(Window.partitionBy()) / shards))


def _gather(placed: DataFrame, shards: int, seed: int) -> DataFrame:
    """One round: members of link groups move to their group's shard as far as quotas allow."""
    room = _loads(placed, shards).withColumn("room", F.col("mean") * (1 + SLACK) - F.col("load"))
    held = (placed.where("linked").groupBy("text_key", "shard").agg(F.sum("size").alias("held"))
            .join(F.broadcast(room.select("shard", "room")), "shard"))
    best = (held.where("room > 0").groupBy("text_key")
            .agg(F.max(F.struct("held", F.xxhash64("text_key", "shard").alias("draw"), "shard")).alias("best"))
            .select("text_key", F.col("best.held").alias("held_there"), F.col("best.shard").alias("wanted")))
    wishes = (held.join(best, "text_key")
              .where("wanted <> shard and held_there >= held")
              .select("text_key", "shard", "wanted"))
    asking = placed.join(wishes, ["text_key", "shard"], "left").withColumn("cell", _cell(seed))
    so_far = Window.partitionBy("wanted").orderBy("cell")
    let_in = (asking.where("wanted is not null").groupBy("wanted", "cell").agg(F.sum("size").alias("coming"))
              .withColumn("coming", F.sum("coming").over(so_far))
              .join(F.broadcast(room.select(F.col("shard").alias("wanted"), "room")), "wanted")
              .where("coming <= room").groupBy("wanted").agg(F.max("cell").alias("last_cell")))
    return (asking.join(F.broadcast(let_in), "wanted", "left")
            .withColumn("shard", F.expr("if(cell <= last_cell, wanted, shard)")).select(placed.columns))


def _even_out(placed: DataFrame, shards: int, seed: int) -> DataFrame:
    """Shards above the mean hand their surplus to those below it, unlinked documents first."""
    loads = _loads(placed, shards).withColumn("over", F.floor(F.col("load") - F.col("mean")))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    gives = (loads.where("over > 0")
             .select("shard", "over", F.coalesce(F.sum("over").over(earlier), F.lit(0)).alias("offset")))
    takes = (loads.where("over < 0").withColumn("lacks", -F.col("over"))
             .withColumn("first", F.coalesce(F.sum("lacks").over(earlier), F.lit(0)))
             .select(F.col("shard").alias("to_shard"), "first", (F.col("first") + F.col("lacks")).alias("last")))
    leaving = (placed.join(F.broadcast(gives), "shard", "left")
               .withColumn("cell", F.when(F.col("size") <= F.col("over"), F.col("linked").cast("int") * CELLS + _cell(seed))))
    order = Window.partitionBy("shard").orderBy("cell")
    moves = (leaving.where("cell is not null").groupBy("shard", "cell", "over", "offset").agg(F.sum("size").alias("leaves"))
             .withColumn("until", F.sum("leaves").over(order)).where("until <= over")
             .withColumn("middle", F.col("offset") + F.col("until") - F.col("leaves") / 2)
             .join(F.broadcast(takes), F.expr("middle >= first and middle < last"))
             .select("shard", "cell", "to_shard"))
    return (leaving.join(F.broadcast(moves), ["shard", "cell"], "left")
            .withColumn("shard", F.coalesce("to_shard", "shard")).select(placed.columns))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Each document's ``shard`` and its ``slot``, gapless from 0 within the shard.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its checksum; a
    null text counts as empty. Shards hold nearly equal bytes, as far as
    single documents allow. Repeated rows each get a slot. An empty table gives
    no rows. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    sized = stored(sized, "shards")
    copies = sized.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    placed = stored(sized.join(copies, "text_key", "left")
                    .select(*sized.columns, F.col("copies").isNotNull().alias("linked"),
                            F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")), "shards")
    for turn in range(rounds):
        placed = stored(_gather(placed, shards, turn), "shards")
    for turn in range(3):
        placed = stored(_even_out(placed, shards, rounds + turn), "shards")
    return (before(placed.withColumn("one", F.lit(1)), "shard", "doc_id", "one", "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))

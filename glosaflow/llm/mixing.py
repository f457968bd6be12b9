"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks.

Every source's documents are shuffled by a hash and laid end to end as one
line of words, which repeats. The mix is a row of slots. Slot j has the point
``frac(j * golden ratio)``, and belongs to the source in whose stretch of the
cumulative targets that point falls: any stretch of the mix then holds every source
close to its share. A source's target is cut into as many equal blocks as it has
slots, and its slots take them in turn, so a source whose target exceeds its
size starts again from its first document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.llm.running import before
from glosaflow.llm.stored import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Slots of a whole mix of at least as many words. More slots follow shares more closely.
SLOTS = 1 << 18
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Words between ASCII white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_id``, ``source_size`` and ``target`` words of each source.

    ``sizes`` has a row for each document. Sources in code-point order, null
    last, weigh ``weights`` in turn. All words are shared out by weight; a
    source stops at ``most`` times its size and its excess is shared again,
    until none is above. That is min(cap, level * weight) for one level, the
    largest that any number of capped sources, taken by cap per weight, leaves.
    The table has a row per source, so its windows are small.
    """
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 F.col("source_id") % len(weights) + 1).cast("double"))
              .withColumn("cap", F.col("source_size") * float(most)))
    everyone = Window.partitionBy()
    full = Window.orderBy(F.col("cap") / F.col("weight"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("target", F.least("cap", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_id", "source_size", "target"))


def _slots(targets: DataFrame) -> DataFrame:
    """source_id, slot (from 0 within its source), place in the mix, and ``slots`` of its source.

    The windows span the slots of the mix, SLOTS at most, and the sources. A
    source too small for any point has one slot at the end.
    """
    share = F.col("words") / F.sum("words").over(Window.partitionBy())
    ahead = F.sum("share").over(Window.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1))
    total = F.least(F.sum("words"), F.lit(SLOTS)).alias("total")
    shares = targets.where("words > 0").withColumn("share", share).select(
        F.coalesce(ahead, F.lit(0.0)).alias("point"), "source_id", F.lit(None).cast("long").alias("place"))
    points = (targets.agg(total).where("total > 0").select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1)).alias("place"))
              .select(F.expr(f"place * {GOLDEN}D - floor(place * {GOLDEN}D)").alias("point"), F.lit(None).cast("int").alias("source_id"), "place"))
    below = Window.orderBy("point", F.col("place").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = (shares.union(points).withColumn("owner", F.last("source_id", ignorenulls=True).over(below))
             .where("place is not null").select(F.col("owner").alias("source_id"), "place"))
    all_owned = (targets.where("words > 0").select("source_id").join(owned, "source_id", "left")
                 .withColumn("place", F.coalesce("place", F.lit(SLOTS) + F.col("source_id"))))
    return all_owned.select(
        "source_id", (F.row_number().over(Window.partitionBy("source_id").orderBy("place")) - 1).cast("long").alias("slot"), "place",
        F.count(F.lit(1)).over(Window.partitionBy("source_id")).alias("slots"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the pieces of the mix.

    Sized documents: doc_id, source, size, source_size, target. Pieces, in the
    order of ``place``: doc_id, pass (0 for the first time), first_word and
    words of the document that a slot takes. Null and empty texts have no
    words and no piece; a table without words gives an empty mix. The result
    depends on rows alone, not on their partitions; doc_id should be unique.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    targets = stored(source_targets(sizes, weights, most).withColumn("words", F.round("target").cast("long")), "mixing")
    slots = stored(_slots(targets), "mixing")
    targets = targets.join(slots.groupBy("source_id").agg(F.max("slots").alias("slots")), "source_id", "left")
    sized = sizes.join(F.broadcast(targets), sizes.source.eqNullSafe(targets.source)).drop(targets.source)
    line = before(sized.where("size > 0"), "source_id", "doc_id", "size", "start")
    passes = (line.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
              .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("words"))).where("start < end"))
    # Block k of n begins at word k * words div n; decimals keep the products from overflowing.
    slot_of = "(cast({} as decimal(20,0)) * slots - 1) div words"
    begin = "(cast({} as decimal(20,0)) * words) div slots"
    pieces = (passes.withColumn("slot", F.explode(F.sequence(F.expr(slot_of.format("start + 1")), F.expr(slot_of.format("end")))))
              .join(slots.drop("slots"), ["source_id", "slot"])
              .withColumn("from", F.greatest("start", F.expr(begin.format("slot"))))
              .withColumn("to", F.least("end", F.expr(begin.format("slot + 1"))))
              .select("place", "doc_id", "pass", (F.col("from") - F.col("start")).alias("first_word"),
                      (F.col("to") - F.col("from")).alias("words")))
    return sized.select("doc_id", "source", "size", "source_size", "target"), pieces


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    sized, pieces = mix(docs)
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix in its order: each row once for every pass that takes its first word.

    ``docs`` may have columns of any name; a doc_id should be unique.
    """
    taken = mix(docs)[1].where("first_word = 0").select(F.col("doc_id").alias("_taken"), F.struct("place", "doc_id", "pass").alias("_place"))
    rows = docs.select(F.struct("*").alias("_row")).join(taken, F.col("_row.doc_id") == F.col("_taken"))
    return rows.repartitionByRange("_place").sortWithinPartitions("_place").select("_row.*")

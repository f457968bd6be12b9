"""Gap-free positions and running sums within groups of a globally sorted frame.

A window over a whole group would put the group — a filing category, or a
payer with a tenth of all rows — into one task. Instead the rows are range
partitioned on (group, order), counted and summed within their partition, and a
small table of per-partition totals turns those local figures into global ones:
a distributed prefix sum.

The rows are checkpointed once, so that the totals and the rows they are joined
back to see the very same partitions. The partitions keep their order, so
a result can be written as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.folders import run_folder

# monotonically_increasing_id() keeps the partition number in the bits above 33.
_PARTITION_SHIFT = 1 << 33


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for all its consumers and cut its lineage, keeping its partitions.

    The rows are checkpointed in the session's checkpoint folder. A local
    session without one gets a folder under the warehouse folder; a cluster
    session is refused, since its executors would write to their own disks.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(run_folder(df.sparkSession, "materialized"))
    return df.checkpoint(eager=True)


def positions_within(df: DataFrame, group: str, order: list[Column],
                     name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each ``group`` value, following ``order``.

    ``order`` must identify rows uniquely within a group, so that positions
    are the same whatever the partitioning or a task retry. Groups are few: the
    table sent to every task has a row for each group and partition.
    """
    sort_cols = [F.col(group)] + list(order)
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    ranked = (ranged.sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)))
    ranked = materialize(ranked)
    bounds = (ranked.groupBy(group, "_pid")
              .agg(F.min("_idx").alias("_start"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bounds = bounds.withColumn("_offset", F.sum("_n").over(before) - F.col("_n"))
    return (ranked.join(F.broadcast(bounds.select(group, "_pid", "_start", "_offset")),
                        [group, "_pid"])
            .withColumn(name, F.col("_idx") - F.col("_start") + F.col("_offset") + F.lit(1))
            .drop("_pid", "_idx", "_start", "_offset"))


def running_within(df: DataFrame, group: str, order: list[Column], sums: dict[str, str],
                   name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` as :func:`positions_within` does, and running sums, for any number of groups.

    ``sums`` maps each new column to the column it adds up, this row included;
    decimals add up exactly, and a null adds nothing. A null ``group`` is a group.
    Only a group that goes on from an earlier partition needs that one's
    totals, so the table sent to every task has at most a row per partition.
    """
    sort_cols = [F.col(group)] + list(order)
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    here = Window.partitionBy(group, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = {name: F.lit(1).cast("long"), **{new: F.col(c) for new, c in sums.items()}}
    local = materialize(ranged.withColumn("_pid", F.spark_partition_id()).select(
        "*", *[F.sum(c).over(here).alias(new) for new, c in counted.items()]))
    totals = local.groupBy(group, "_pid").agg(
        F.max(name).alias(f"_{name}"), *[F.sum(c).alias(f"_{new}") for new, c in sums.items()])
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.select(F.col(group).alias("_group"), F.col("_pid").alias("_part"),
                             *[F.sum(f"_{new}").over(earlier).alias(f"_{new}") for new in counted])
               .where(F.col(f"_{name}").isNotNull()))
    joined = local.join(F.broadcast(carried), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_pid") == F.col("_part")), "left")
    return joined.select(*df.columns, *[
        F.coalesce(F.col(new) + F.col(f"_{new}"), F.col(new), F.col(f"_{new}")).alias(new) for new in counted])

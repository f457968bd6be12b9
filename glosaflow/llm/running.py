"""Running totals within groups of any size, without a task for each group.

A group's rows are put in an order that a hash of their key decides, cut into
buckets by that hash. Bucket totals are a small table (groups times BUCKETS
rows) whose running sums give each bucket its start; a window then only spans
one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def before(df: DataFrame, group: str, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    Rows of a group are ordered by the hash of ``key``, then by ``key``; rows
    that share a key have an order of their own that may change when ``df``
    is computed again. ``group`` has no nulls.
    """
    placed = df.withColumn("_hash", F.xxhash64(key)).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
              .select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, "_bucket").orderBy("_hash", key)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_hash", "_bucket", "_inside", "_start"))

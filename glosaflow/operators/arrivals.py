"""How late items change an invoice: arrivals of export files against item states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.operators import invoices as inv
from glosaflow.spec import KEY


def transition_delays(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days until an item with another state reaches an invoice that began in one state.

    An item arrives on the first date logged for its file; items of files
    without one are left out. One row per pair of first state and late state.
    """
    arrivals = (deliveries.where("delivered_at is not null").groupBy("_file")
                .agg(F.min(F.to_date("delivered_at")).alias("arrived")))
    arrived = inv.with_item_state(items).join(arrivals, "_file")
    by_day = arrived.groupBy(*KEY, "arrived").agg(F.min("item_state").alias("lo"), F.max("item_state").alias("hi"))
    began = (by_day.groupBy(*KEY).agg(F.min(F.struct("arrived", "lo", "hi")).alias("first")).where("first.lo = first.hi")
             .select(*KEY, F.col("first.arrived").alias("first_day"), F.col("first.lo").alias("from_state")))
    late = (inv.join_on_key(arrived, began).where("item_state <> from_state")
            .groupBy(*KEY, "from_state", "first_day")
            .agg(F.min(F.struct("arrived", "_file", "_row", "item_state")).alias("late"))
            .select("from_state", F.col("late.item_state").alias("late_state"),
                    F.date_diff("late.arrived", "first_day").alias("days")))
    return (late.groupBy("from_state", "late_state")
            .agg(F.count(F.lit(1)).alias("invoices"), F.min("days").alias("min_days"),
                 F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("median_days"),
                 F.avg("days").alias("mean_days"), F.max("days").alias("max_days")))

"""Approximate answers with stated error bounds, for very large inputs.

* Distinct invoices per category: HyperLogLog++ (``approx_count_distinct``),
  merged across partitions before the shuffle.
* Amount quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose
  answers are actual input values within the requested rank error.
* Heavy-hitter payers: Spark's frequent-items sketch (``approx_top_k``), merged
  across partitions in the same aggregation that counts the rows. Its error and
  its memory are bounded by the number of values it tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.operators.audit import category_label_table
from glosaflow.spec import KEY

# Relative standard deviation of the distinct-count sketch: 1% gives 2% at two sigmas.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Values that the frequent-items sketch tracks: counts err by less than 0.1% of the rows.
TRACKED = 8192


def approx_category_counts(classified: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct invoices and exact items per category, all five."""
    per = (classified.groupBy("category")
           .agg(F.approx_count_distinct(F.struct(*KEY), rsd).alias("invoices"),
                F.count(F.lit(1)).alias("items")))
    labels = F.broadcast(category_label_table(classified.sparkSession))
    zero = F.lit(0).cast("long")
    return (labels.join(per, "category", "left")
            .select("category", "label", F.coalesce("invoices", zero).alias("invoices"),
                    F.coalesce("items", zero).alias("items")))


def approx_amount_quantiles(summaries: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact summary count and estimated p50, p90 and p99 of amounts."""
    q = F.percentile_approx("vr_glosa", [0.5, 0.9, 0.99], accuracy)
    return (summaries.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_hitters(values: DataFrame, column: str, report_share: float = 0.02,
                         ignore_share: float = 0.01, tracked: int = TRACKED) -> DataFrame:
    """Values of ``column`` holding at least ``report_share`` of the rows, in one pass.

    Every value at or above ``report_share`` is reported, none below
    ``ignore_share``. Nulls are not counted.
    """
    threshold = (report_share + ignore_share) / 2
    most = int(1 / threshold) + 1
    return (values.where(F.col(column).isNotNull())
            .agg(F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
            .select(F.explode("top").alias("t"), "rows").where(F.col("t.count") >= F.col("rows") * threshold)
            .select(F.col("t.item").alias(column), F.col("t.count").alias("est")))


def approx_top_payers(items: DataFrame) -> DataFrame:
    """Payers holding a large share of clean items, with estimated item counts."""
    return (approx_heavy_hitters(items, "nom_terce")
            .select(F.col("nom_terce").alias("payer"), F.col("est").alias("est_items")))

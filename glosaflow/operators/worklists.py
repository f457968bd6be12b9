"""Worklists: per payer, the invoices with items still to be filed, the oldest objection first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.operators import invoices as inv
from glosaflow.operators.ordering import running_within
from glosaflow.operators.quality import payer_key
from glosaflow.spec import KEY

COLUMNS = ("payer_key", "position", *KEY, "oldest_objection", "open_items", "account_items", "open_amount", "running_amount")


def with_payer_key(rows: DataFrame) -> DataFrame:
    """Add ``payer_key`` to rows with ``nom_terce``; each spelling is folded once."""
    names = rows.select("nom_terce").where(F.col("nom_terce").isNotNull()).distinct()
    return rows.join(names.withColumn("payer_key", payer_key(F.col("nom_terce"))), "nom_terce", "left")


def filing_worklists(items: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per payer and invoice with unfiled items, in working order with a running amount.

    Spellings of a payer that differ in case, spacing or accent encoding share
    a worklist; items without a payer have one of their own. Items are
    summed per invoice before anything is sorted, so what is ordered across
    tasks are invoices.
    """
    def combined(rows: DataFrame, payer: str, *sums) -> DataFrame:
        return rows.groupBy(payer, *KEY).agg(*sums, F.min("oldest_objection").alias("oldest_objection"))

    opened = items.where(~inv.has_filing_date()).withColumn("oldest_objection", F.col("gl_fecha"))
    spelled = combined(opened, "nom_terce", F.count(F.lit(1)).alias("open_items"), F.count_if(inv.has_account()).alias("account_items"),
                       inv.exact_total("vr_glosa").alias("total"), inv.large_total("vr_glosa").alias("large"))
    invoices = combined(with_payer_key(spelled), "payer_key",
                        *[F.sum(c).alias(c) for c in ("open_items", "account_items", "total", "large")])
    order = [F.col("oldest_objection").asc_nulls_last(), *[F.col(k).asc_nulls_first() for k in KEY]]
    placed = running_within(invoices, "payer_key", order, {"total_so_far": "total", "large_so_far": "large"}, partitions=partitions)
    return (placed.withColumn("open_amount", inv.settle("total", "large"))
            .withColumn("running_amount", inv.settle("total_so_far", "large_so_far")).select(*COLUMNS))

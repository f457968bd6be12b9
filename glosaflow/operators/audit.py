"""Headline counts per filing category and the reconciliation check."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.operators import invoices as inv
from glosaflow.spec import CATEGORIES, CATEGORY_LABELS

log = logging.getLogger(__name__)


def category_label_table(spark) -> DataFrame:
    """The five category codes with their labels; five fixed rows, safe to broadcast."""
    return spark.createDataFrame([(c, CATEGORY_LABELS[c]) for c in CATEGORIES],
                                 "category string, label string")


def counts_from_rollup(rollup: DataFrame, null_safe: bool = False) -> DataFrame:
    """Invoices and items per category, all five categories, zeros included."""
    per_category = (rollup
                    .select(F.explode(inv.categories(null_safe)).alias("category"), "items")
                    .groupBy("category")
                    .agg(F.count(F.lit(1)).alias("invoices"), F.sum("items").alias("items")))
    labels = F.broadcast(category_label_table(rollup.sparkSession))
    return (labels.join(per_category, "category", "left")
            .select("category", "label",
                    F.coalesce("invoices", F.lit(0).cast("long")).alias("invoices"),
                    F.coalesce("items", F.lit(0).cast("long")).alias("items")))


def category_counts(items: DataFrame, null_safe: bool = False) -> DataFrame:
    """Distinct invoices and item rows per filing category of clean items.

    Invoice keys with null parts are counted as values. By default a pure
    invoice with a null key part counts under its state and under T5.
    """
    return counts_from_rollup(inv.invoice_rollup(inv.with_item_state(items)), null_safe)


def reconcile_counts(items: DataFrame) -> DataFrame:
    """One row comparing the distinct invoices with the sum of category invoices.

    Both key modes are checked in one pass over the invoice rollup. A false
    ``ok`` is a finding, not an error.
    """
    rollup = inv.invoice_rollup(inv.with_item_state(items))
    return (rollup.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.coalesce(F.sum(F.size(inv.categories(False))), F.lit(0)).cast("long")
         .alias("category_sum"),
        F.coalesce(F.sum(F.size(inv.categories(True))), F.lit(0)).cast("long")
         .alias("category_sum_null_safe"))
        .select("total_invoices", "category_sum",
                (F.col("total_invoices") == F.col("category_sum")).alias("ok"),
                "category_sum_null_safe",
                (F.col("total_invoices") == F.col("category_sum_null_safe")).alias("ok_null_safe")))


def warn_on_mismatch(reconciliation: DataFrame, null_safe: bool = False) -> dict:
    """Collect the one-row reconciliation, log a warning on a mismatch of the key mode and return it."""
    row = reconciliation.first().asDict()
    if not row["ok_null_safe" if null_safe else "ok"]:
        log.warning("category invoices add up to %s, the clean table holds %s distinct "
                    "invoices; pure invoices with a null key part count twice",
                    row["category_sum_null_safe" if null_safe else "category_sum"], row["total_invoices"])
    return row


def payer_reconciliation(items: DataFrame) -> DataFrame:
    """Per payer of each invoice's first item: where the default categories double count.

    ``invoices`` counts distinct invoice keys, ``category_sum`` the invoices
    summed over the five categories by default; they differ by the pure
    invoices with a null key part, which ``double_counted`` counts.
    """
    rollup = inv.invoice_rollup(inv.with_item_state(items))
    twice = inv.is_pure() & inv.key_has_null()
    return (rollup.groupBy(F.col("first.nom_terce").alias("payer"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum(F.size(inv.categories(False))).cast("long").alias("category_sum"),
                 F.count_if(twice).alias("double_counted"))
            .withColumn("ok", F.col("invoices") == F.col("category_sum")))


def monthly_double_counts(items: DataFrame) -> DataFrame:
    """Per payer and objection month of each invoice's first item: invoices under two categories.

    A pure invoice with a null key part counts under its state and as mixed.
    """
    rollup = inv.invoice_rollup(inv.with_item_state(items))
    return (rollup.groupBy(F.col("first.nom_terce").alias("payer"),
                           F.trunc("first.gl_fecha", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.count_if(inv.key_has_null()).alias("null_key_invoices"),
                 F.count_if(inv.key_has_null() & inv.is_pure()).alias("double_counted"))
            .withColumn("double_counted_share", F.col("double_counted") / F.col("invoices")))

"""A hot invoice holding a third of all rows: exact results, and the join splits it."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from glosaflow.operators import audit, report
from glosaflow.operators import invoices as inv


@contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _skewed_items(spark, n=60_000):
    # Made-up items: every third row belongs to one capitation-style invoice.
    hot = F.col("id") % 3 == 0
    return spark.range(n).select(
        F.lit("f").alias("_file"), F.col("id").alias("_row"),
        F.lit("2024-01-01").cast("date").alias("gl_fecha"),
        F.when(hot, F.lit("FE")).otherwise(F.lit("FV")).alias("fc_serie"),
        F.when(hot, F.lit(99999999)).otherwise(F.col("id") % 5000).cast("long").alias("fc_docn"),
        F.when(hot, F.lit(222222222)).otherwise(F.col("id") % 7).cast("long").alias("gl_docn"),
        F.lit("P").alias("nom_terce"), F.lit(1.5).alias("vr_glosa"), F.lit("AI").alias("estatus1"),
        F.lit(None).cast("date").alias("fecha_gl"),
        (F.col("id") % 2).cast("long").alias("gr_docn"),
        F.when(F.col("id") % 4 == 0, F.lit("2024-02-01").cast("date")).alias("fecha_rep"),
        F.lit("x").alias("Factura"))


def test_hot_invoice_is_split_and_exact(spark):
    with conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                        "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        items = _skewed_items(spark)
        classified = inv.classify_items(items)
        rows = classified.collect()
        plan = classified._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
        hot = {r["category"] for r in rows if r["fc_docn"] == 99999999}
        assert hot == {"T5"} and sum(r["fc_docn"] == 99999999 for r in rows) == 20_000
        counts = {r["category"]: r["items"] for r in audit.category_counts(items).collect()}
        assert sum(counts.values()) == 60_000
        summary = (report.summary_detail(items)
                   .where("fc_docn = 99999999 AND tipo_de_fila = 'Resumen Factura'").first())
        assert summary["total_items_factura"] == 20_000 and summary["vr_glosa"] == 30_000.0


def test_hot_account_links_without_pairs(spark):
    from glosaflow.operators import linking
    from test_linking import brute_force
    # Made-up items: every third item carries one shared account.
    items = _skewed_items(spark, n=3_000).withColumn(
        "gr_docn", F.when(F.col("_row") % 3 == 1, F.lit(42)).otherwise(F.col("gr_docn"))
        .cast("long"))
    got = {(r["fc_serie"], r["fc_docn"], r["gl_docn"]):
           ((r["group_serie"], r["group_docn"], r["group_gl_docn"]), r["group_invoices"])
           for r in linking.linked_invoice_groups(items).collect()}
    assert got == brute_force([r.asDict() for r in items.collect()])

"""Properties of classification and the report over generated dirty rows."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glosaflow.operators import cleaning, report
from glosaflow.operators import invoices as inv
from glosaflow.spec import BLANK_DATE_TEXT, KEY, RAW_TEXT_SCHEMA

T0 = datetime(2024, 1, 15)

# Small pools so that invoices repeat, keys collide and null parts occur.
series = st.sampled_from(["FE", "FV", " FE", None])
numbers = st.sampled_from(["1001", "1.001", "1002", "S/N", None])
patients = st.sampled_from(["501", "502", None])
statuses = st.sampled_from(["AI", "C1", "CO", "ai", " C2", None])
accounts = st.sampled_from(["0", "7.001", "-1", "N/A", None])
filings = st.sampled_from(["2024-03-05 10:11:12", BLANK_DATE_TEXT, "2024-02-30 00:00:00",
                           None, "2024-3-5 1:2:3"])
amounts = st.sampled_from(["1500,50", "0.1", "1e3", "NaN", None, "-20"])

row = st.tuples(series, numbers, patients, st.just("P"), amounts, statuses, accounts, filings)


def _items(spark, rows):
    raw = spark.createDataFrame(
        [("f", i, T0, *r[:6], T0, *r[6:]) for i, r in enumerate(rows)], RAW_TEXT_SCHEMA)
    return cleaning.clean_text_rows(raw)


PROPERTY = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPERTY
@given(st.lists(row, min_size=1, max_size=25))
def test_state_counts_add_up_and_amounts_match(spark, rows):
    items = _items(spark, rows)
    sd = report.summary_detail(items).cache()
    summaries = sd.where("tipo_de_fila = 'Resumen Factura'").collect()
    for s in summaries:
        assert s["total_items_factura"] == (s["con_cc_y_con_fr"] + s["con_cc_y_sin_fr"]
                                            + s["sin_cc_y_sin_fr"] + s["sin_cc_y_con_fr"])
    details = (sd.where("tipo_de_fila <> 'Resumen Factura'")
               .groupBy("category", *KEY)
               .agg(F.count(F.lit(1)).alias("n"), inv.exact_sum("vr_glosa").alias("amount"))
               .collect())
    by_key = {(d["category"], d["fc_serie"], d["fc_docn"], d["gl_docn"]): d for d in details}
    assert len(by_key) == len(summaries)
    for s in summaries:
        d = by_key[(s["category"], s["fc_serie"], s["fc_docn"], s["gl_docn"])]
        assert d["n"] == s["total_items_factura"]
        assert abs(d["amount"] - s["vr_glosa"]) < 1e-6
    sd.unpersist()


@PROPERTY
@given(st.lists(row, min_size=1, max_size=25))
def test_classification_survives_repartitioning(spark, rows):
    items = _items(spark, rows)
    a = sorted(tuple(r) for r in inv.classify_items(items).collect())
    b = sorted(tuple(r) for r in inv.classify_items(items.repartition(5)).collect())
    assert a == b
    pa = sorted(tuple(r) for r in report.filing_report(items).collect())
    pb = sorted(tuple(r) for r in report.filing_report(items.repartition(3), partitions=4).collect())
    assert pa == pb


@PROPERTY
@given(st.lists(row, min_size=1, max_size=25))
def test_null_safe_keys_give_one_category_per_item(spark, rows):
    items = _items(spark, rows)
    n = items.count()
    safe = inv.classify_items(items, null_safe=True)
    assert safe.count() == n
    assert safe.select("_row").distinct().count() == n
    per_invoice = safe.groupBy(*KEY).agg(F.countDistinct("category").alias("c")).collect()
    assert all(r["c"] == 1 for r in per_invoice)
    default = inv.classify_items(items).groupBy("_row").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("category").alias("cats")).collect()
    for r in default:
        assert r["rows"] in (1, 2)
        if r["rows"] == 2:
            assert "T5" in r["cats"]


@PROPERTY
@given(st.lists(row, min_size=1, max_size=25))
def test_positions_are_gap_free_per_category(spark, rows):
    items = _items(spark, rows)
    got = report.filing_report(items).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"),
        F.max("position").alias("hi"), F.countDistinct("position").alias("d")).collect()
    for r in got:
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])

"""Golden cases: the cleaning rules one value at a time, and a hand-checked edge table."""

from __future__ import annotations

import math
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from glosaflow.functions import parsing
from glosaflow.operators import audit, cleaning, report
from glosaflow.operators import invoices as inv
from glosaflow.spec import BLANK_DATE_TEXT, RAW_TEXT_SCHEMA


def _one(spark, column, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(column(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("text,expected", [
    ("1.234", 1234), ("+12", 12), ("-5", -5), (" 12 ", None), ("1,5", None), ("1e3", None),
    ("1_000", None), ("", None), ("9223372036854775808", None), ("S/N", None), ("FE-", None),
    ("1.000.001.418", 1000001418), ("12\n", None),
])
def test_parse_doc_number(spark, text, expected):
    assert _one(spark, parsing.parse_doc_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1234,56", 1234.56), ("1.234", 1.234), (",5", 0.5), ("1e3", 1000.0), ("40e5", 4e6),
    ("1.234,56", 0.0), ("$ 5", 0.0), ("12d", 0.0), (" 12 ", 0.0), ("NaN", 0.0), ("1e999", 0.0),
    (None, 0.0), ("-1500,50", -1500.5), ("120.000", 120.0), ("", 0.0), (".", 0.0),
])
def test_parse_amount(spark, text, expected):
    assert _one(spark, parsing.parse_amount, text) == expected


@pytest.mark.parametrize("text,expected", [("7.001", 7001), ("N/A", 0), (None, 0), ("0.0", 0),
                                           ("-1", -1)])
def test_parse_account(spark, text, expected):
    assert _one(spark, parsing.parse_account, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05 10:11:12", date(2024, 3, 5)), ("2024-3-5 1:2:3", date(2024, 3, 5)),
    (BLANK_DATE_TEXT, None), (BLANK_DATE_TEXT + "  ", None), ("2024-03-05", None),
    ("2024-02-30 00:00:00", None), ("2024-03-05 10:11:12.5", None), ("05/03/2024", None),
    ("2024-03-05 24:00:00", None), ("2024-03-05 10:60:00", None), ("2024-03-05 10:11:60", None),
    (" 2024-03-05 10:11:12", None), ("N/A", None), ("", None), (None, None),
    ("2024-02-29 23:59:59", date(2024, 2, 29)),
])
def test_parse_filing_date(spark, text, expected):
    assert _one(spark, parsing.parse_filing_date, text) == expected


@pytest.mark.parametrize("serial,expected", [
    (45356.0, date(2024, 3, 5)), (45356.75, date(2024, 3, 5)), (0.0, date(1899, 12, 30)),
    (60.0, date(1900, 2, 28)), (61.0, date(1900, 3, 1)), (math.nan, None), (None, None),
    (math.inf, None),
])
def test_parse_filing_serial(spark, serial, expected):
    assert _one(spark, parsing.serial_to_date, serial, "double") == expected


def test_invoice_label(spark):
    df = spark.createDataFrame([("FE", 1001), (None, 1001), ("FE", None)], "s string, n long")
    got = [r[0] for r in df.select(parsing.invoice_label("s", "n")).collect()]
    assert got == ["FE1001", None, None]


T0 = datetime(2024, 1, 15, 9, 0, 0)
T1 = datetime(2024, 2, 1, 17, 30, 0)

# A made-up edge table: dotted ids, dropped statuses, null fills, mixed invoices,
# a shared label, a null series and an unparsable number.
EDGE = [
    ("FE", "1.001", "501", "Norte", "1500,50", "AI", "7.001", "2024-03-05 10:11:12"),
    ("FE", "1001", "501", "Norte", "499.50", "C1", "7001", "2024-03-06 00:00:00"),
    ("FE", "1001", "501", "Norte", "999", "XX", None, None),
    ("FE", "1002", "502", "Sur", "1.234,56", "C2", "7002", BLANK_DATE_TEXT),
    ("FE", "1003", "503", "Sur", None, "C3", None, None),
    ("FE", "1003", "503", "Sur", "1.234", "CO", "N/A", "2024-03-05"),
    ("FV", "1004", "504", "Este", "200", "AI", "0", "2024-04-01 08:00:00"),
    ("FV", "1005", "505", None, "10", "AI", "7005", None),
    ("FV", "1005", "505", "Este", "20", "C1", "7005", "2024-04-02 09:00:00"),
    ("FV", "1005", "506", "Este", "30", "C1", "-1", "2024-04-03 09:00:00"),
    (None, "1006", "507", "Oeste", "40", "AI", "7006", "2024-05-01 00:00:00"),
    ("FV", "S/N", "508", "Oeste", "50", "AI", None, None),
    ("FV", "1007", "509", "Oeste", "60", "ai", None, None),
    ("FV", "1008", "510", "Oeste", "70", None, None, None),
]

# Expected summaries: category, key, items, state counts, payer, filing date, amount, detail rows.
EDGE_SUMMARIES = [
    ("T1", None, 1006, 507, 1, (1, 0, 0, 0), "Oeste", date(2024, 5, 1), 40.0, [12]),
    ("T1", "FE", 1001, 501, 2, (2, 0, 0, 0), "Norte", date(2024, 3, 5), 2000.0, [2, 3]),
    ("T1", "FV", 1005, 506, 1, (1, 0, 0, 0), "Este", date(2024, 4, 3), 30.0, [11]),
    ("T2", "FE", 1002, 502, 1, (0, 1, 0, 0), "Sur", None, 0.0, [5]),
    ("T3", "FE", 1003, 503, 2, (0, 0, 2, 0), "Sur", None, 1.234, [6, 7]),
    ("T3", "FV", None, 508, 1, (0, 0, 1, 0), "Oeste", None, 50.0, [13]),
    ("T4", "FV", 1004, 504, 1, (0, 0, 0, 1), "Este", date(2024, 4, 1), 200.0, [8]),
    ("T5", None, 1006, 507, 1, (1, 0, 0, 0), "Oeste", date(2024, 5, 1), 40.0, [12]),
    ("T5", "FV", None, 508, 1, (0, 0, 1, 0), "Oeste", None, 50.0, [13]),
    ("T5", "FV", 1005, 505, 2, (1, 1, 0, 0), None, None, 30.0, [9, 10]),
]


@pytest.fixture()
def edge_items(spark):
    raw = spark.createDataFrame(
        [("edge.xlsx", i + 2, T0, *r[:6], T1, *r[6:]) for i, r in enumerate(EDGE)],
        RAW_TEXT_SCHEMA)
    return cleaning.clean_text_rows(raw)


def test_edge_table_report(edge_items):
    rows = report.filing_report(edge_items).collect()
    assert len(rows) == 23
    summaries = sorted((r for r in rows if r["tipo_de_fila"] == "Resumen Factura"),
                       key=lambda r: (r["category"], r["position"]))
    assert len(summaries) == len(EDGE_SUMMARIES)
    for got, want in zip(summaries, EDGE_SUMMARIES):
        cat, serie, docn, gl, items, states, payer, filed, amount, details = want
        assert (got["category"], got["serie"], got["n_factura"], got["no_paciente_gl_docn"]) == \
            (cat, serie, docn, gl)
        assert got["total_items_factura"] == items
        assert (got["con_cc_y_con_fr"], got["con_cc_y_sin_fr"], got["sin_cc_y_sin_fr"],
                got["sin_cc_y_con_fr"]) == states
        assert (got["entidad"], got["fecha_radicado"]) == (payer, filed)
        assert got["valor_glosa"] == pytest.approx(amount, abs=1e-9)
        following = [r for r in rows if r["category"] == cat
                     and got["position"] < r["position"] <= got["position"] + items]
        assert all(r["tipo_de_fila"] == "Detalle Ítem" for r in following)
        assert [r["n_factura"] for r in following] == [docn] * items


def test_edge_table_reconciliation(edge_items):
    row = audit.reconcile_counts(edge_items).first()
    assert (row["total_invoices"], row["category_sum"], row["ok"]) == (8, 10, False)
    assert (row["category_sum_null_safe"], row["ok_null_safe"]) == (8, True)
    counts = {r["category"]: r["invoices"] for r in
              audit.category_counts(edge_items, null_safe=True).collect()}
    assert counts == {"T1": 3, "T2": 1, "T3": 2, "T4": 1, "T5": 1}


def test_edge_table_accounts_shown_empty_when_zero(edge_items):
    rows = report.filing_report(edge_items).where("tipo_de_fila = 'Detalle Ítem'").collect()
    shown = {r["n_factura"]: r["cuenta_de_cobro"] for r in rows if r["n_factura"] in (1004, 1003)}
    assert shown == {1004: None, 1003: None}


def test_very_large_amounts_are_summed_too(spark):
    # Made-up rows: one amount far beyond any real objection.
    rows = [("FE", "2001", "601", "Norte", "1e40", "AI", "7", None),
            ("FE", "2001", "601", "Norte", "5", "AI", "7", None),
            ("FE", "2002", "602", "Norte", "1500,25", "AI", "7", None)]
    raw = spark.createDataFrame(
        [("big.xlsx", i + 2, T0, *r[:6], T1, *r[6:]) for i, r in enumerate(rows)],
        RAW_TEXT_SCHEMA)
    items = cleaning.clean_text_rows(raw)
    got = {r["fc_docn"]: r["vr_glosa"] for r in report.summary_detail(items)
           .where("tipo_de_fila = 'Resumen Factura'").collect()}
    assert got == {2001: pytest.approx(1e40), 2002: 1500.25}


def test_very_large_amounts_do_not_swallow_others_in_any_order(spark):
    for order in permutations([1e30, 5.0, -1e30]):
        amounts = spark.createDataFrame([(x,) for x in order], "x double").repartition(1)
        assert amounts.agg(inv.exact_sum("x")).first()[0] == 5.0

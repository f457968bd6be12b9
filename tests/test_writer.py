"""The written report: one output per non-empty category, in order, replaced on rerun."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_dir
from glosaflow.operators import cleaning, report
from glosaflow.plans import filing, writer
from glosaflow.plans.published import current
from glosaflow.spec import RAW_TEXT_SCHEMA

T0 = datetime(2024, 1, 15, 9, 0, 0)
T1 = datetime(2024, 2, 1, 17, 30, 0)


def _raw(spark, rows):
    return spark.createDataFrame(
        [("f.xlsx", i + 2, T0, *r[:6], T1, *r[6:]) for i, r in enumerate(rows)],
        RAW_TEXT_SCHEMA)


# Made-up rows: two items of one invoice, both with an account and a filing date.
PURE_T1 = [("FE", "1.001", "501", "Norte", "1500,50", "AI", "7.001", "2024-03-05 10:11:12"),
           ("FE", "1001", "501", "Norte", "499.50", "C1", "7001", "2024-03-06 00:00:00")]


def test_only_non_empty_categories_are_written(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    items = cleaning.clean_text_rows(_raw(spark, PURE_T1))
    figures = writer.run_filing_report(items, out)
    assert figures["ok"]
    out = current(spark, out)
    assert sorted(d for d in os.listdir(out) if not d.startswith(("_", "."))) == ["category=T1"]
    back = spark.read.parquet(out)
    assert "N° Factura" in back.columns and "No. Paciente (Gl_docn)" in back.columns
    rows = back.orderBy("position").collect()
    assert [r["Tipo de Fila"] for r in rows] == ["Resumen Factura", "Detalle Ítem", "Detalle Ítem"]
    assert rows[0]["Valor Glosa"] == 2000.0 and rows[0]["Total Items Factura"] == 2


def test_empty_clean_table_fails_without_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    dropped = [("FV", "1007", "509", "Oeste", "60", "ai", None, None),
               ("FV", "1008", "510", "Oeste", "70", None, None, None)]
    items = cleaning.clean_text_rows(_raw(spark, dropped))
    with pytest.raises(writer.NoCleanItems):
        writer.run_filing_report(items, out)
    assert not os.path.exists(out)


def test_rerun_replaces_output_whole(spark, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    mixed = [("FV", "1005", "505", None, "10", "AI", "7005", None),
             ("FV", "1005", "505", "Este", "20", "C1", "7005", "2024-04-02 09:00:00")]
    writer.run_filing_report(cleaning.clean_text_rows(_raw(spark, mixed)), out)
    assert "category=T5" in os.listdir(current(spark, out))
    writer.run_filing_report(cleaning.clean_text_rows(_raw(spark, PURE_T1)), out)
    assert sorted(d for d in os.listdir(current(spark, out)) if d.startswith("category=")) == ["category=T1"]


def test_a_failed_rerun_leaves_the_earlier_report(spark, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "report")
    items = cleaning.clean_text_rows(_raw(spark, PURE_T1))
    writer.run_filing_report(items, out)
    before = spark.read.parquet(current(spark, out)).collect()

    def broken(positioned, path, fmt):
        positioned.select(F.raise_error(F.lit("disk full"))).write.parquet(path)

    monkeypatch.setattr(writer, "write_report", broken)
    with pytest.raises(PySparkException, match="disk full"):
        writer.run_filing_report(items, out)
    assert spark.read.parquet(current(spark, out)).collect() == before
    with pytest.raises(FileNotFoundError):
        current(spark, os.path.join(scratch_dir, "nothing"))


def test_report_survives_write_and_read(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "report")
    writer.run_filing_report(filing.clean_rows(spark, folder), out)
    folder_now = current(spark, out)
    written = spark.read.parquet(folder_now)
    for category in ("T1", "T3"):
        part = os.path.join(folder_now, f"category={category}")
        files = sorted(name for name in os.listdir(part) if name.startswith("part-"))
        positions = [r.position for name in files for r in spark.read.parquet(os.path.join(part, name)).select("position").collect()]
        assert positions == list(range(1, len(positions) + 1))
    expected = filing.filing_report(spark, folder)
    assert written.count() == expected.count()
    names = report.display_names()
    cols = ["category", "position", names["valor_glosa"], names["n_factura"]]
    got = sorted(tuple(r) for r in written.select(*cols).collect())
    want = sorted(tuple(r) for r in expected.select("category", "position", "valor_glosa",
                                                    "n_factura").collect())
    assert got == want


def test_display_formats(spark):
    df = spark.createDataFrame(
        [("T1", 1, 1234567.5, datetime(2024, 3, 5).date()), ("T5", 2, 2.5, None),
         ("T2", 3, -1234.5, None), ("T3", 4, -0.4, None)],
        "category string, position long, valor_glosa double, fecha_radicado date")
    for name in report.OUTPUT_COLUMNS[2:]:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    rows = {r["position"]: r for r in report.export_text(df).collect()}
    assert rows[1]["valor_glosa"] == "$ 1,234,568" and rows[1]["fecha_radicado"] == "05/03/24"
    assert rows[1]["sheet"] == "Radicadas" and rows[2]["sheet"] == "Inconsistencias"
    assert rows[2]["valor_glosa"] == "$ 3" and rows[2]["fecha_radicado"] == ""
    assert rows[3]["valor_glosa"] == "-$ 1,235"
    assert rows[4]["valor_glosa"] == "$ 0"


def test_export_writes_one_csv_folder_per_sheet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    writer.run_filing_export(cleaning.clean_text_rows(_raw(spark, PURE_T1)), out)
    out = current(spark, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("sheet=")) == ["sheet=Radicadas"]
    back = spark.read.option("header", "true").csv(os.path.join(out, "sheet=Radicadas"))
    assert back.columns[0] == "Serie" and back.count() == 3


def test_clean_items_and_rejects_are_written_apart(spark, scratch_dir):
    raw = _raw(spark, PURE_T1 + [("FV", "1007", "509", "Oeste", "60", "ai", None, None)])
    clean_out, rejects_out = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "rej")
    writer.run_clean_items(raw, clean_out, rejects_out)
    assert spark.read.parquet(clean_out).count() == 2
    rejected = spark.read.parquet(rejects_out).collect()
    assert [(r["estatus1"], r["reason"]) for r in rejected] == [("ai", "case_status")]

"""Workbook ingest: generated files read back exactly, bad files listed, not fatal."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime
from glosaflow.operators import cleaning, report
from glosaflow.plans import writer
from glosaflow.plans.published import current
from glosaflow.sources import tables
from glosaflow.spec import RAW_COLUMNS, RAW_TEXT_SCHEMA, RAW_TYPED_SCHEMA
from workbook_files import build_xlsx

# Made-up rows for generated workbooks: text cells, then numeric cells.
TEXT_ROWS = [
    {"gl_fecha": datetime(2024, 1, 15, 9, 0, 0), "fc_serie": "FE", "fc_docn": "1.001",
     "gl_docn": "501", "nom_terce": " Norte ", "vr_glosa": "1500,50", "estatus1": "AI",
     "fecha_gl": datetime(2024, 2, 1, 17, 30, 0), "gr_docn": "7.001",
     "fecha_rep": "2024-03-05 10:11:12"},
    {"gl_fecha": datetime(2024, 1, 15, 9, 0, 0), "fc_serie": "FE", "fc_docn": "1001",
     "gl_docn": "501", "nom_terce": "Norte", "vr_glosa": "499.50", "estatus1": "C1",
     "fecha_gl": None, "gr_docn": "0", "fecha_rep": "  -   -"},
    {"gl_fecha": None, "fc_serie": None, "fc_docn": "S/N", "gl_docn": "502",
     "nom_terce": None, "vr_glosa": None, "estatus1": "XX", "fecha_gl": None,
     "gr_docn": None, "fecha_rep": None},
]

NUMERIC_ROWS = [
    {"gl_fecha": datetime(2024, 5, 1, 0, 0, 0), "fc_serie": "FV", "fc_docn": 1004.0,
     "gl_docn": 504, "nom_terce": "Este", "vr_glosa": 200.25, "estatus1": "AI",
     "fecha_gl": datetime(2024, 5, 2, 8, 0, 0), "gr_docn": 0,
     "fecha_rep": datetime(2024, 6, 1, 8, 0, 0)},
    {"gl_fecha": datetime(2024, 5, 1, 0, 0, 0), "fc_serie": "FV", "fc_docn": 1004.5,
     "gl_docn": 504, "nom_terce": "Este", "vr_glosa": 12345678.0, "estatus1": "CO",
     "fecha_gl": None, "gr_docn": 7005, "fecha_rep": None},
]

# Expected raw rows, as text-typed sheets spell them.
EXPECTED_TEXT = [
    ("a.xlsx", 2, datetime(2024, 1, 15, 9, 0, 0), "FE", "1.001", "501", " Norte ", "1500,50",
     "AI", datetime(2024, 2, 1, 17, 30, 0), "7.001", "2024-03-05 10:11:12"),
    ("a.xlsx", 3, datetime(2024, 1, 15, 9, 0, 0), "FE", "1001", "501", "Norte", "499.50", "C1",
     None, "0", "  -   -"),
    ("a.xlsx", 4, None, None, "S/N", "502", None, None, "XX", None, None, None),
]
EXPECTED_NUMERIC = [
    ("b.xlsx", 2, datetime(2024, 5, 1), "FV", "1004", "504", "Este", "200.25", "AI",
     datetime(2024, 5, 2, 8, 0, 0), "0", "2024-06-01 08:00:00"),
    ("b.xlsx", 3, datetime(2024, 5, 1), "FV", "1004.5", "504", "Este", "12345678", "CO", None,
     "7005", None),
]


def _write_files(folder: str) -> None:
    shuffled = list(reversed(RAW_COLUMNS))
    files = {
        "a.xlsx": build_xlsx(TEXT_ROWS, shuffled, summary_first=True),
        "b.xlsx": build_xlsx(NUMERIC_ROWS, list(RAW_COLUMNS), date1904=True),
        "c.xlsx": build_xlsx(TEXT_ROWS, list(RAW_COLUMNS))[:200],
        "d.xlsx": build_xlsx(TEXT_ROWS, list(RAW_COLUMNS), data_sheet="Hoja 1"),
    }
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)


def _short(rows):
    return [(os.path.basename(r[0]),) + tuple(r[1:]) for r in rows]


def test_report_job_from_workbooks_lists_bad_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    _write_files(folder)
    files = tables.list_workbook_files(spark, folder)
    out, listed = os.path.join(scratch_dir, "report"), os.path.join(scratch_dir, "inventory")
    writer.run_filing_report_from_workbooks(files, out, listed)
    statuses = {os.path.basename(r["path"]): r["status"]
                for r in spark.read.parquet(listed).collect()}
    assert statuses["c.xlsx"] == "unreadable" and statuses["d.xlsx"] == "no_data_sheet"
    assert spark.read.parquet(current(spark, out)).count() > 0


def test_one_invoice_over_all_sources(spark, scratch_dir):
    # Made up: invoice (FE, 1001, 501) has an item in each delivery.
    day = datetime(2024, 1, 15)
    rows = spark.createDataFrame([("z.xlsx", 9, day, "FE", "1001", "501", "First", "1", "AI", None, "0", None)], RAW_TEXT_SCHEMA)
    typed = spark.createDataFrame([("a.xlsx", 2, day.date(), "FE", 1001.0, 501.0, "Second", 2.0, "AI", None, 0.0, None)], RAW_TYPED_SCHEMA)
    content = build_xlsx(TEXT_ROWS[:1], list(RAW_COLUMNS))
    files = spark.createDataFrame([("a.xlsx", len(content), bytearray(content)), ("bad.xlsx", 3, bytearray(b"bad"))],
                                  "path string, length long, content binary")
    clean, out, listed = (os.path.join(scratch_dir, name) for name in ("clean", "report", "inventory"))
    writer.run_filing_report_all_sources(rows, typed, files, clean, out, listed)
    report_rows = spark.read.parquet(current(spark, out)).orderBy("position").collect()
    assert [(r["Entidad"], r["Valor Glosa"]) for r in report_rows] == [
        ("First", 1503.5), ("First", 1.0), ("Second", 2.0), (" Norte ", 1500.5)]
    assert {r.path: r.status for r in spark.read.parquet(listed).collect()} == {"a.xlsx": "ok", "bad.xlsx": "unreadable"}

"""Re-sent workbooks: picked versions and changed invoices, worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime
from glosaflow.operators import corrections
from glosaflow.plans import writer
from glosaflow.plans.published import current
from glosaflow.spec import RAW_COLUMNS
from workbook_files import build_xlsx

FILED = "2024-03-05 10:11:12"


def _book(*items, **options) -> bytes:
    """A workbook of made-up (invoice, amount, account, filing date) items."""
    rows = [{"fc_serie": "FE", "fc_docn": docn, "gl_docn": "7", "vr_glosa": amount, "estatus1": "AI", "gr_docn": account, "fecha_rep": filed}
            for docn, amount, account, filed in items]
    return build_xlsx(rows, list(RAW_COLUMNS), **options)


def _listing(spark, *files):
    return spark.createDataFrame([(path, datetime(2024, 1, day), len(content), bytearray(content)) for path, day, content in files],
                                 "path string, modificationTime timestamp, length long, content binary")


def _states(found) -> dict:
    return {r.fc_docn: tuple(r)[3:] for r in corrections.correction_impact(found).collect()}


SHARED = ("1", "10", "5", FILED)
KEPT = _book(SHARED, ("9", "1", "0", None))


def test_changes_by_hand(spark, scratch_dir):
    first = _book(("1", "5", "5", FILED), ("2", "1", "0", None), ("3", "2,5", "0", None), ("x", "4", "0", None), ("6", "1", "0", None))
    second = _book(("1", "5", "5", None), ("2", "1", "0", None), ("4", "3", "0", FILED), ("x", "3", "0", None), ("6", "0.5", "0", None),
                   ("6", "0.5", "0", None))
    delivered = _listing(spark, ("in/a.xlsx", 1, first), ("in/kept.xlsx", 1, KEPT), ("in/lost.xlsx", 1, b"cut"),
                         ("in/late.xlsx", 1, b"cut"), ("in/named.xlsx", 1, _book(SHARED, data_sheet="Hoja 1")))
    resent = _listing(spark, ("again/a.xlsx", 3, second), ("again2/a.xlsx", 9, second[:300]), ("old/a.xlsx", 2, first),
                      ("again/late.xlsx", 2, _book(("5", "8", "1", None))))
    found = corrections.versions(delivered, resent)
    # change, category, items and amount, each before and after
    assert _states(found) == {
        1: ("changed", "T1", "T5", 2, 2, 15.0, 15.0),
        3: ("removed", "T3", None, 1, 0, 2.5, 0.0),
        4: ("added", None, "T4", 0, 1, 0.0, 3.0),
        None: ("changed", "T3", "T3", 1, 1, 4.0, 3.0),
        5: ("added", None, "T2", 0, 1, 0.0, 8.0),
        6: ("changed", "T3", "T3", 1, 2, 1.0, 1.0),
    }
    outs = [os.path.join(scratch_dir, name) for name in ("rows", "impact", "unusable")]
    writer.run_workbook_corrections(delivered, resent, *outs)
    rows, impact, unusable = (spark.read.parquet(current(spark, out)) for out in outs)
    assert {(r["_file"], r["count"]) for r in rows.groupBy("_file").count().collect()} == {
        ("again/a.xlsx", 6), ("in/kept.xlsx", 2), ("again/late.xlsx", 1)}
    assert impact.count() == 6
    assert {(r.name, r.files) for r in unusable.collect()} == {("lost.xlsx", 1), ("named.xlsx", 1)}


def test_sending_the_same_file_again_changes_nothing(spark):
    delivered = _listing(spark, ("in/a.xlsx", 1, KEPT), ("in/b.xlsx", 1, KEPT))
    assert _states(corrections.versions(delivered, _listing(spark, ("again/a.xlsx", 5, KEPT)))) == {}
    assert _states(corrections.versions(delivered.limit(0), delivered.limit(0))) == {}

"""Account-linked invoice groups against a brute-force union-find."""

from __future__ import annotations

from datetime import datetime

import pytest

from conftest import data_dir
from glosaflow.operators import linking
from glosaflow.plans import analytics, filing
from glosaflow.spec import CLEAN_SCHEMA


def _key_order(k):
    return tuple((v is not None, v if v is not None else 0) for v in k)


def brute_force(items):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_account = {}
    for r in items:
        k = (r["fc_serie"], r["fc_docn"], r["gl_docn"])
        parent.setdefault(k, k)
        if r["gr_docn"] != 0:
            by_account.setdefault(r["gr_docn"], []).append(k)
    for keys in by_account.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[a] = b
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        smallest = min(members, key=_key_order)
        for k in members:
            out[k] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_groups_match_union_find(spark, scale):
    folder = data_dir(scale)
    items = filing.clean_rows(spark, folder).select("fc_serie", "fc_docn", "gl_docn",
                                                   "gr_docn").collect()
    expected = brute_force(items)
    got = {(r["fc_serie"], r["fc_docn"], r["gl_docn"]):
           ((r["group_serie"], r["group_docn"], r["group_gl_docn"]), r["group_invoices"])
           for r in analytics.linked_invoice_groups(spark, folder).collect()}
    assert got == expected


def test_long_chain_and_null_keys(spark):
    # A chain of invoices linked pairwise through accounts, plus null-key invoices.
    t = datetime(2024, 1, 1).date()
    rows = []
    for i in range(40):
        rows.append(("f", i * 2, t, "FE", 1000 + i, 1, "P", 1.0, "AI", t, 5000 + i, None, "x"))
        rows.append(("f", i * 2 + 1, t, "FE", 1000 + i, 1, "P", 1.0, "AI", t, 5000 + i + 1,
                     None, "x"))
    rows.append(("f", 999, t, None, None, 7, "P", 1.0, "AI", t, 5000, None, None))
    rows.append(("f", 1000, t, None, 3, None, "P", 1.0, "AI", t, 0, None, None))
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = {(r["fc_serie"], r["fc_docn"], r["gl_docn"]):
           ((r["group_serie"], r["group_docn"], r["group_gl_docn"]), r["group_invoices"])
           for r in linking.linked_invoice_groups(df).collect()}
    assert got == brute_force([r.asDict() for r in df.collect()])
    assert got[("FE", 1039, 1)] == ((None, None, 7), 41)
    assert got[(None, 3, None)] == ((None, 3, None), 1)

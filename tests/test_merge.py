"""Merging batches of export files into stored invoice summaries."""

from __future__ import annotations

import os

from conftest import data_dir, spark_rows
from glosaflow.plans import filing, streams
from glosaflow.sources import tables
from glosaflow.spec import RAW_TEXT_SCHEMA
from glosaflow.streaming import merge


def _batches(spark, folder, n):
    raw = tables.read_text_rows(spark, folder)
    names = sorted(r["_file"] for r in raw.select("_file").distinct().collect())
    groups = [names[i::n] for i in range(n)]
    return raw, [raw.where(raw["_file"].isin(g)) for g in groups]


def test_merge_in_any_order_equals_all_at_once(spark, scratch_dir):
    folder = data_dir("sf0.01")
    raw, batches = _batches(spark, folder, 3)
    expected = spark_rows(filing.invoice_summaries(spark, folder))
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    for batch in batches:
        merge.merge_batch(spark, a, batch)
    for batch in reversed(batches):
        merge.merge_batch(spark, b, batch)
    assert spark_rows(merge.summaries(spark, a)) == expected
    assert spark_rows(merge.summaries(spark, b)) == expected


def test_reapplying_a_batch_changes_nothing(spark, scratch_dir):
    folder = data_dir("odd")
    raw, batches = _batches(spark, folder, 2)
    store = os.path.join(scratch_dir, "s")
    v1 = merge.merge_batch(spark, store, batches[0])
    before = spark_rows(merge.summaries(spark, store))
    assert merge.merge_batch(spark, store, batches[0]) == v1
    assert spark_rows(merge.summaries(spark, store)) == before
    merge.merge_batch(spark, store, batches[1])
    assert spark_rows(merge.summaries(spark, store)) == \
        spark_rows(filing.invoice_summaries(spark, folder))


def test_after_each_batch_the_store_equals_summaries_so_far(spark, scratch_dir):
    folder = data_dir("odd")
    raw, batches = _batches(spark, folder, 3)
    store = os.path.join(scratch_dir, "s")
    from glosaflow.operators import cleaning
    from glosaflow.operators import invoices as inv
    seen = None
    for batch in batches:
        merge.merge_batch(spark, store, batch)
        seen = batch if seen is None else seen.unionByName(batch)
        so_far = inv.invoice_summaries(inv.invoice_rollup(inv.with_item_state(
            cleaning.clean_text_rows(seen))))
        assert spark_rows(merge.summaries(spark, store)) == spark_rows(so_far)


def test_registered_merge_equals_summaries(spark):
    folder = data_dir("odd")
    assert spark_rows(streams.invoice_summary_merge(spark, folder)) == \
        spark_rows(filing.invoice_summaries(spark, folder))


def test_category_changes_match_summaries_between_batches(spark, scratch_dir):
    from glosaflow.operators import cleaning
    from glosaflow.operators import invoices as inv
    folder = data_dir("odd")
    raw, batches = _batches(spark, folder, 3)
    store = os.path.join(scratch_dir, "s")
    seen, expected = None, set()
    previous = None
    for version, batch in enumerate(batches, start=1):
        merge.merge_batch(spark, store, batch)
        seen = batch if seen is None else seen.unionByName(batch)
        rollup = inv.invoice_rollup(inv.with_item_state(cleaning.clean_text_rows(seen)))
        current = {}
        for r in inv.invoice_summaries(rollup).collect():
            key = (r["fc_serie"], r["fc_docn"], r["gl_docn"])
            current.setdefault(key, []).append(r["category"])
        current = {k: ",".join(sorted(v)) for k, v in current.items()}
        if previous is not None:
            expected |= {(version, *k, previous[k], c) for k, c in current.items()
                         if k in previous and previous[k] != c}
        previous = current
    got = {tuple(r) for r in merge.category_changes(spark, store).collect()}
    assert got == expected


def _monthly_table(spark, folder):
    """A table of four made-up monthly files; the invoice FE 1 gets a filed item in the third."""
    rows = [(f"export_{month}.xlsx", row, None, "FE", str(row), "7", "Payer", "10", "C2", None, "0",
             "2024-03-01 00:00:00" if (month, row) == (3, 1) else None)
            for month in (1, 2, 3, 4) for row in (1, month + 1)]
    spark.createDataFrame(rows, RAW_TEXT_SCHEMA).write.parquet(
        tables.table_path(folder, tables.TEXT_ROWS))


def _rows_and_plans(spark, monkeypatch, folder, query):
    """The result of ``query``, and the plan of the rows that each of its merges goes on to clean.

    Spark is kept from choosing a join by the size of its small test table.
    """
    plans, clean = [], merge.cleaning.clean_text_rows

    def seen(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return clean(rows)

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with monkeypatch.context() as patched:
            patched.setattr(merge.cleaning, "clean_text_rows", seen)
            return spark_rows(query(spark, folder)), plans
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_category_changes_pick_a_batch_without_shuffling_its_rows(spark, monkeypatch, scratch_dir):
    _monthly_table(spark, scratch_dir)
    rows, plans = _rows_and_plans(spark, monkeypatch, scratch_dir, streams.category_changes_by_batch)
    assert rows == [(3, "FE", 1, 7, "T3", "T5")]
    assert len(plans) == 4
    assert all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)


def test_summary_merge_picks_a_batch_without_shuffling_its_rows(spark, monkeypatch, scratch_dir):
    _monthly_table(spark, scratch_dir)
    rows, plans = _rows_and_plans(spark, monkeypatch, scratch_dir, streams.invoice_summary_merge)
    assert rows == spark_rows(filing.invoice_summaries(spark, scratch_dir))
    assert len(plans) == 4
    assert all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)

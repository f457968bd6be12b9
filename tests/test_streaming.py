"""Continuous jobs: batches in any order, stops and restarts, same end result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, spark_rows
from glosaflow.plans import filing, streams
from glosaflow.streaming import invoices as live


def _land_slices(source: str, landing: str, parts: int, seed: int) -> list[str]:
    """Split a table's rows into ``parts`` files, rows shuffled across them."""
    table = pq.read_table(source)
    import numpy as np
    order = np.random.default_rng(seed).permutation(table.num_rows)
    paths = []
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = os.path.join(landing, f"slice-{i:03d}.parquet")
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


@pytest.fixture()
def sliced(scratch_dir):
    """Slices of the sf0.01 text rows, landed in two rounds to force a restart."""
    staging = os.path.join(scratch_dir, "staging")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    paths = _land_slices(os.path.join(data_dir("sf0.01"), "glosa_rows.parquet"), staging, 5, 3)
    return staging, landing, paths


def _run_in_two_rounds(spark, sliced, start, out, checkpoint):
    staging, landing, paths = sliced
    for round_paths in (paths[:2], paths[2:]):
        for p in round_paths:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        stream = live.read_raw_stream(spark, landing, max_files_per_trigger=1)
        start(stream, out, checkpoint).awaitTermination()


def test_category_counts_stream_matches_batch(spark, sliced, scratch_dir):
    out, ck = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ck")
    _run_in_two_rounds(spark, sliced, live.start_category_counts, out, ck)
    published = spark.read.parquet(out)
    assert published.select("batch_id").distinct().count() == 5
    assert published.groupBy("batch_id").count().where("count <> 5").count() == 0
    got = spark_rows(live.read_category_counts(spark, out))
    assert got == spark_rows(filing.category_counts(spark, data_dir("sf0.01")))


def test_invoice_totals_stream_matches_batch(spark, sliced, scratch_dir):
    out, ck = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ck")
    _run_in_two_rounds(spark, sliced, live.start_invoice_totals, out, ck)
    got = spark_rows(live.read_invoice_totals(spark, out))
    assert got == spark_rows(filing.invoice_totals(spark, data_dir("sf0.01")))


def test_classification_stream_matches_batch(spark, sliced, scratch_dir):
    out, ck = os.path.join(scratch_dir, "classes"), os.path.join(scratch_dir, "ck")
    _run_in_two_rounds(spark, sliced, live.start_classification, out, ck)
    got = spark_rows(live.read_classification(spark, out))
    assert got == spark_rows(filing.classify_invoices(spark, data_dir("sf0.01")))


def test_clean_stream_matches_batch(spark, sliced, scratch_dir):
    out, ck = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ck")
    _run_in_two_rounds(spark, sliced, live.start_clean_items, out, ck)
    folder = data_dir("sf0.01")
    assert spark_rows(live.read_clean_items(spark, out)) == spark_rows(filing.clean_items(spark, folder))
    assert spark_rows(live.read_rejects(spark, out)) == \
        spark_rows(filing.cleaning_rejects(spark, folder))


def test_registered_stream_runs_over_whole_table(spark):
    folder = data_dir("odd")
    assert spark_rows(streams.category_counts_stream(spark, folder)) == \
        spark_rows(filing.category_counts(spark, folder))


def test_replayed_batch_replaces_its_own_rows(spark, scratch_dir):
    from glosaflow.streaming import store
    out = os.path.join(scratch_dir, "out")
    store.write_batch(spark.createDataFrame([(1,), (2,)], "v int"), out, 0)
    store.write_batch(spark.createDataFrame([(3,), (4,), (5,)], "v int"), out, 1)
    # A retry of batch 1 after a failure writes its rows again.
    store.write_batch(spark.createDataFrame([(3,), (4,), (5,)], "v int"), out, 1)
    got = sorted((r["v"], r["batch_id"]) for r in store.read_batches(spark, out, "v int").collect())
    assert got == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 1)]

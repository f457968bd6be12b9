"""Filing worklists: rows worked out by hand, the written folders, and running sums across partitions."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from glosaflow.operators import cleaning, worklists
from glosaflow.operators.ordering import running_within
from glosaflow.plans import worklists as jobs
from glosaflow.plans.published import current
from glosaflow.spec import RAW_TEXT_SCHEMA


def _items(spark, rows):
    """Clean items from made-up (objection day, series, invoice, patient, payer, amount, account, filing date)."""
    full = [("f.xlsx", i + 2, day and datetime(2024, 1, day), serie, docn, patient, payer, amount, "AI", None, account, filed)
            for i, (day, serie, docn, patient, payer, amount, account, filed) in enumerate(rows)]
    return cleaning.clean_text_rows(spark.createDataFrame(full, RAW_TEXT_SCHEMA))


ROWS = [
    (9, "FE", "2", "7", "Caja  Norté", "10,5", "0", None),
    (5, "FE", "2", "7", " caja norté ", "1", "88", None),
    (5, "FE", "2", "7", "CAJA NORTÉ", "100", "0", "2024-03-05 10:11:12"),  # filed, so not on the list
    (5, None, "2", "7", "Caja Norté", "2", "0", None),
    (None, "FE", "1", "7", "Caja Norté", "0.25", "0", "junk"),
    (1, "FE", "3", "7", None, "7", "0", "  -   -"),
    (1, "FE", "3", "7", None, "7", "0", None),
    (1, "FE", "4", "7", "Filed", "7", "0", "2024-03-05 10:11:12"),
]
EXPECTED = [
    ("caja norté", 1, None, 2, 7, date(2024, 1, 5), 1, 0, 2.0, 2.0),
    ("caja norté", 2, "FE", 2, 7, date(2024, 1, 5), 2, 1, 11.5, 13.5),
    ("caja norté", 3, "FE", 1, 7, None, 1, 0, 0.25, 13.75),
    (None, 1, "FE", 3, 7, date(2024, 1, 1), 2, 0, 14.0, 14.0),
]


def test_worklists_by_hand(spark):
    assert_same_rows(spark_rows(worklists.filing_worklists(_items(spark, ROWS), partitions=3)), sorted(
        EXPECTED, key=lambda r: (r[0] is None, r[1])))
    assert worklists.filing_worklists(_items(spark, ROWS).limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_worklists_match_sql(spark, scale):
    found = jobs.payer_filing_worklists(spark, data_dir(scale))
    assert_same_rows(spark_rows(found), duck_rows(duck(scale), jobs.PAYER_FILING_WORKLISTS_SQL))


def test_one_folder_per_payer_replaced_whole(spark, scratch_dir):
    out = os.path.join(scratch_dir, "lists")
    jobs.run_payer_worklists(_items(spark, ROWS), out)
    first = current(spark, out)
    assert len([name for name in os.listdir(first) if name.startswith("payer=")]) == 2
    back = spark.read.parquet(first)
    assert [r.position for r in back.where("payer_key is not null").collect()] == [1, 2, 3]
    jobs.run_payer_worklists(_items(spark, ROWS[5:6]), out)
    assert [name for name in os.listdir(current(spark, out)) if name.startswith("payer=")] == ["payer=no-payer_none"]


def test_running_sums_cross_partitions(spark):
    # One group holds most rows, so it spans many partitions; nulls form a group too.
    rows = spark.range(4000).select(
        F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, F.concat(F.lit("g"), F.col("id").cast("string"))).alias("g"),
        F.col("id").alias("n"), F.when(F.col("id") % 3 > 0, F.col("id") / 4).cast("decimal(38,10)").alias("v"))
    seen: dict = {}
    for r in sorted(running_within(rows, "g", [F.col("n")], {"so_far": "v"}, partitions=16).collect(), key=lambda r: r.n):
        count, total = seen.get(r.g, (0, None))
        count, total = count + 1, total if r.v is None else (total or Decimal(0)) + r.v
        assert (r.position, r.so_far) == (count, total)
        seen[r.g] = (count, total)
    assert len(seen) == 402

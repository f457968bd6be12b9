"""Look values up by a key that very many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, unique: str) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row per ``key``); nulls where it has none.

    A plain join would send all rows of one key to one task. Here the column
    ``unique`` deals them into PARTS parts, and the table's row is first brought
    to each part that occurs. ``rows`` is read twice, so it should be narrow.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(unique), F.lit(PARTS)))
    found = dealt.select(key, "_part").distinct().join(table, key)
    return dealt.join(found, [key, "_part"], "left").drop("_part")

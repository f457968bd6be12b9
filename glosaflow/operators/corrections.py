"""Re-sent workbooks: which version counts, and which invoices it changes.

Files with the same name after the last '/' are versions of one workbook. An
invoice may have items in several workbooks, so its state before and after is
taken over all of them. Both states come from one aggregation: every item says
whether it belongs to the old state, the new one, or both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.operators import cleaning
from glosaflow.operators import invoices as inv
from glosaflow.operators.ordering import materialize
from glosaflow.sources import workbook
from glosaflow.spec import KEY, MIXED

SIDES = ("before", "after")


@dataclass(frozen=True)
class Versions:
    """Decoded deliveries, by whether they were re-sent, and what became of each version.

    ``files`` has a row per delivered file: name, path, resent, status, and whether
    it is the version that counts ``before`` and ``after`` the re-sent files arrived.
    """

    sheets: dict[bool, DataFrame]
    files: DataFrame


def versions(delivered: DataFrame, resent: DataFrame) -> Versions:
    """Decode both listings once and pick each workbook's newest usable version.

    The newest has the latest modificationTime, then the greatest path. Files
    that can't be read, or lack the data sheet, are never picked.
    """
    listings = {False: delivered, True: resent}
    sheets = {again: materialize(workbook.decoded(files)) for again, files in listings.items()}
    known = [workbook.inventory_of(sheets[again]).join(listings[again].select("path", "modificationTime"), "path")
             .select(F.substring_index("path", "/", -1).alias("name"), "path", "modificationTime", "status", F.lit(again).alias("resent"))
             for again in listings]
    files = known[0].unionByName(known[1])
    usable = F.col("status") == workbook.OK
    version = F.struct("modificationTime", "path", "resent")
    newest = files.groupBy("name").agg(F.max(F.when(usable & ~F.col("resent"), version)).alias("old"),
                                       F.max(F.when(usable, version)).alias("new"))
    picked = {side: F.coalesce(version == F.col(kind), F.lit(False)) for side, kind in zip(SIDES, ("old", "new"))}
    return Versions(sheets, materialize(files.join(newest, "name").select("name", "path", "resent", "status", *[
        is_it.alias(side) for side, is_it in picked.items()])))


def corrected_rows(found: Versions) -> DataFrame:
    """Raw item rows of every workbook's newest usable version."""
    def rows(again: bool) -> DataFrame:
        chosen = found.files.where(F.col("after") & (F.col("resent") == again)).select(F.col("path").alias("_file"))
        return workbook.rows_of(found.sheets[again]).join(chosen, "_file", "left_semi")

    return rows(False).unionByName(rows(True))


def unusable_workbooks(found: Versions) -> DataFrame:
    """Workbooks without any usable version: name, how many files came, and the path of the last in order."""
    return (found.files.groupBy("name").agg(F.bool_or("after").alias("usable"), F.count(F.lit(1)).alias("files"), F.max("path").alias("path"))
            .where("not usable").drop("usable"))


def _state(side: str) -> dict[str, Column]:
    """Aggregates of an invoice's items on one side; amounts stay apart until they are settled."""
    here = F.col(side)
    code = F.when(here, F.substring(inv.item_state(), 2, 1).cast("int"))
    amount = F.when(here, F.col("vr_glosa"))
    return {f"items_{side}": F.count_if(here), f"low_{side}": F.min(code), f"high_{side}": F.max(code),
            f"total_{side}": inv.exact_total(amount), f"large_{side}": inv.large_total(amount)}


def correction_impact(found: Versions) -> DataFrame:
    """Invoices whose category, item count or amount the re-sent workbooks change, with both states.

    Keys compare null-safely, so every invoice has one category. An invoice is
    'added' or 'removed' when one side has no item of it, else 'changed'.
    """
    def items(again: bool) -> DataFrame:
        chosen = found.files.where(F.col("resent") == again).select(F.col("path").alias("_file"), *SIDES).where("before or after")
        return cleaning.clean_text_rows(workbook.rows_of(found.sheets[again])).join(chosen, "_file")

    def category(side: str) -> Column:
        low = F.col(f"low_{side}")
        return F.when(low == F.col(f"high_{side}"), F.concat(F.lit("T"), low.cast("string"))).when(low.isNotNull(), MIXED)

    states = items(False).unionByName(items(True)).groupBy(*KEY).agg(
        *[value.alias(name) for side in SIDES for name, value in _state(side).items()])
    compared = states.select(
        *KEY, F.when(F.col("items_before") == 0, "added").when(F.col("items_after") == 0, "removed").otherwise("changed").alias("change"),
        *[category(side).alias(f"category_{side}") for side in SIDES], *[f"items_{side}" for side in SIDES],
        *[F.coalesce(inv.settle(f"total_{side}", f"large_{side}"), F.lit(0.0)).alias(f"amount_{side}") for side in SIDES])
    same = [F.col(f"{what}_before").eqNullSafe(F.col(f"{what}_after")) for what in ("category", "items", "amount")]
    return compared.where(~(same[0] & same[1] & same[2]))

"""Data-quality findings over raw rows and clean items.

Each finding is an aggregation that combines partial results before the
shuffle, so even a set of copies or a spelling that holds a third of all
rows reaches the reducers as a handful of partial rows. Where a finding
needs a value per row of a group (such as the spellings of one number),
the group is aggregated first and only the aggregated rows are windowed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glosaflow.functions import parsing
from glosaflow.operators import invoices as inv
from glosaflow.operators.cleaning import keep_valid, text_value_losses, valid_status
from glosaflow.spec import KEY, ORDER


def content_columns(raw: DataFrame) -> list[str]:
    """Every column but the source order: what makes two rows copies."""
    return [c for c in raw.columns if c not in ORDER]


def content_digest(raw: DataFrame) -> Column:
    """SHA-256 of a row's content, the same for copies only.

    Every value stands behind its length and a null is a mark of its own, so
    different rows never spell the same text. Copies are found by digest, which
    spares shuffling whole rows with their remarks.
    """
    def spelled(column: str) -> Column:
        text = F.col(column).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(spelled, content_columns(raw))), 256))


def duplicate_item_rows(raw: DataFrame) -> DataFrame:
    """Sets of two or more raw rows with identical content, nulls equal.

    One row per set: its first (_file, _row), its size and how many files it
    spans.
    """
    per_file = (raw.groupBy(content_digest(raw).alias("content"), "_file")
                .agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("min_row")))
    return (per_file.groupBy("content")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"),
                 F.min(F.struct("_file", "min_row")).alias("first"))
            .where(F.col("copies") >= 2)
            .select(F.col("first._file").alias("first_file"),
                    F.col("first.min_row").alias("first_row"),
                    "copies", "files"))


def file_quality_summary(raw: DataFrame) -> DataFrame:
    """Per export file: rows, kept, rejected, value losses, repeats, objection range.

    A repeat is a row whose content already appeared at a smaller
    (_file, _row). Each content group has exactly one first row, so the
    repeats of a file are its rows minus the groups that start in it.
    """
    per_file = raw.groupBy("_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid_status()).alias("kept"),
        F.count_if(~valid_status()).alias("rejected"),
        F.min(F.col("gl_fecha").cast("date")).alias("first_objection"),
        F.max(F.col("gl_fecha").cast("date")).alias("last_objection"))
    firsts = (raw.groupBy(content_digest(raw).alias("content")).agg(F.min(F.struct(*ORDER)).alias("first"))
              .groupBy(F.col("first._file").alias("_file"))
              .agg(F.count(F.lit(1)).alias("firsts")))
    losses = (text_value_losses(raw).groupBy("_file")
              .agg(F.count(F.lit(1)).alias("value_losses")))
    zero = F.lit(0).cast("long")
    return (per_file.join(firsts, "_file", "left").join(losses, "_file", "left")
            .select("_file", "rows", "kept", "rejected",
                    F.coalesce("value_losses", zero).alias("value_losses"),
                    (F.col("rows") - F.coalesce("firsts", zero)).alias("repeats"),
                    "first_objection", "last_objection"))


def date_order_violations(items: DataFrame) -> DataFrame:
    """Items answered or filed before their objection date, with the gap in days."""
    def problem(kind: str, date: str) -> Column:
        return F.when(F.col(date) < F.col("gl_fecha"),
                      F.struct(F.lit(kind).alias("kind"),
                               F.datediff("gl_fecha", date).alias("days")))

    found = F.array(problem("response_before_objection", "fecha_gl"),
                    problem("filed_before_objection", "fecha_rep"))
    return (items.select("_file", "_row", F.explode(found).alias("p"))
            .where(F.col("p").isNotNull())
            .select("_file", "_row", "p.kind", "p.days"))


def key_spelling_variants(raw: DataFrame) -> DataFrame:
    """Raw spellings of kept rows that clean to the same invoice or patient number."""
    kept = raw.where(keep_valid())
    spelled = kept.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), parsing.parse_doc_number(c).alias("clean_value"),
                 F.col(c).alias("raw"))
        for c in ("fc_docn", "gl_docn")])).alias("s")).select("s.*")
    counted = (spelled.where(F.col("clean_value").isNotNull())
               .groupBy("column", "clean_value", "raw").agg(F.count(F.lit(1)).alias("rows")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column", "clean_value"))
    return (counted.withColumn("_spellings", spellings)
            .where(F.col("_spellings") >= 2).drop("_spellings"))


def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


nfc = F.pandas_udf(_nfc, T.StringType())


def payer_key(name: Column) -> Column:
    """Payer name folded for comparison: NFC, outer space trimmed, inner runs one space, lower."""
    spaced = F.regexp_replace(nfc(name), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(spaced, r"^ | $", ""))


def payer_name_variants(raw: DataFrame) -> DataFrame:
    """Raw payer spellings that fold to a key shared with another spelling.

    Names are counted first, so the Unicode normalization runs once per
    distinct spelling rather than once per row.
    """
    names = (raw.where(F.col("nom_terce").isNotNull())
             .groupBy(F.col("nom_terce").alias("raw")).agg(F.count(F.lit(1)).alias("rows")))
    keyed = names.withColumn("payer_key", payer_key(F.col("raw")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("payer_key"))
    return (keyed.withColumn("_variants", variants).where(F.col("_variants") >= 2)
            .select("payer_key", "raw", "rows"))


def series_split_invoices(items: DataFrame) -> DataFrame:
    """Keys that differ only in the case or outer spaces of their series text."""
    norm = F.upper(F.trim(F.col("fc_serie")))
    keys = (items.where(F.col("fc_serie").isNotNull() & F.col("fc_docn").isNotNull()
                        & F.col("gl_docn").isNotNull())
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("items"))
            .withColumn("series_norm", norm))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("series_norm", "fc_docn", "gl_docn"))
    return (keys.withColumn("_n", spellings).where(F.col("_n") >= 2)
            .select(*KEY, "series_norm", "items"))


def invoice_label_collisions(items: DataFrame) -> DataFrame:
    """Invoice labels (series and number, no separator) held by several keys."""
    keys = (items.where(F.col("Factura").isNotNull())
            .groupBy("Factura", *KEY).agg(F.count(F.lit(1)).alias("items")))
    holders = F.count(F.lit(1)).over(Window.partitionBy("Factura"))
    return (keys.withColumn("_n", holders).where(F.col("_n") >= 2)
            .select("Factura", *KEY, "items"))


def split_invoices_across_files(items: DataFrame) -> DataFrame:
    """Invoices whose items arrived in two or more export files."""
    return (items.groupBy(*KEY).agg(
        F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("items"),
        F.min("_file").alias("first_file"), F.max("_file").alias("last_file"))
        .where(F.col("files") >= 2))


def null_key_invoices(items: DataFrame) -> DataFrame:
    """Invoices with a null key part, their item count and whether they are pure."""
    rollup = inv.invoice_rollup(inv.with_item_state(items.where(inv.key_has_null())))
    parts = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in KEY])
    return rollup.select(*KEY, parts.alias("null_parts"), "items", inv.is_pure().alias("pure"))

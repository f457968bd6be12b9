"""Keeping invoice summaries current as batches of export files arrive.

The stored table holds, per invoice key, *mergeable* totals: item and state
counts, the exact decimal amount and the first item's values (the smallest
(_file, _row) wins). Merging a batch aggregates only the batch's rows and
combines them with the stored totals by key, so the result does not depend
on batch order, and an invoice whose late items change its category simply
gets a new category from its new counts — its old summary row is gone.

Every merge writes a new version of the totals, then records the batch's
files under the same version; a version counts once its files are
recorded, so an interrupted merge leaves the previous version current and a
retry redoes it. Files already recorded are skipped, which makes reapplying
a batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from glosaflow.operators import cleaning
from glosaflow.operators import invoices as inv
from glosaflow.spec import KEY
from glosaflow.streaming.invoices import categories_from_counts

_TOTALS = ("items", "t1_items", "t2_items", "t3_items", "t4_items")


def _files_path(store: str) -> str:
    return f"{store}/files"


def _totals_path(store: str, version: int) -> str:
    return f"{store}/invoices/version={version}"


def merged_files(spark: SparkSession, store: str) -> DataFrame | None:
    """Files merged so far with the version that merged them, or None for a new store."""
    try:
        return spark.read.schema("_file string, version bigint").parquet(_files_path(store))
    except AnalysisException:
        return None


def current_version(spark: SparkSession, store: str) -> int:
    """The latest committed version of the store; 0 for a new store."""
    files = merged_files(spark, store)
    if files is None:
        return 0
    return files.agg(F.max("version")).first()[0] or 0


def read_totals(spark: SparkSession, store: str) -> DataFrame | None:
    """The per-invoice totals of the current version, or None for a new store."""
    version = current_version(spark, store)
    if version == 0:
        return None
    return spark.read.parquet(_totals_path(store, version))


def _batch_totals(items: DataFrame) -> DataFrame:
    rollup = inv.invoice_rollup(inv.with_item_state(items))
    return rollup.select(*KEY, *_TOTALS, "amount_total", "amount_large", "first")


def rows_of_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of ``raw`` whose ``_file`` is listed in ``files``.

    The list of names goes to every task, so the rows are filtered where they
    are read instead of being shuffled by file name.
    """
    return raw.join(F.broadcast(files), "_file", "left_semi")


def merge_batch(spark: SparkSession, store: str, raw_batch: DataFrame) -> int:
    """Merge a batch of whole export files into the store; returns the current version.

    Files already merged are skipped; a batch with nothing new changes nothing.
    """
    version = current_version(spark, store)
    batch_files = raw_batch.select("_file").distinct()
    done = merged_files(spark, store)
    if done is not None:
        batch_files = batch_files.join(F.broadcast(done.select("_file")), "_file", "left_anti")
    batch_files = batch_files.cache()
    try:
        if not batch_files.limit(1).collect():
            return version
        fresh = rows_of_files(raw_batch, batch_files)
        totals = _batch_totals(cleaning.clean_text_rows(fresh))
        previous = read_totals(spark, store)
        if previous is not None:
            totals = (previous.unionByName(totals).groupBy(*KEY)
                      .agg(*[F.sum(c).alias(c) for c in _TOTALS],
                           F.sum("amount_total").alias("amount_total"),
                           F.sum("amount_large").alias("amount_large"),
                           F.min("first").alias("first")))
        new_version = version + 1
        totals.write.mode("overwrite").parquet(_totals_path(store, new_version))
        (batch_files.withColumn("version", F.lit(new_version).cast("long"))
         .write.mode("append").parquet(_files_path(store)))
        return new_version
    finally:
        batch_files.unpersist()


def summaries(spark: SparkSession, store: str) -> DataFrame:
    """The invoice summary rows of the current version: one per (category, invoice)."""
    totals = read_totals(spark, store)
    if totals is None:
        raise LookupError(f"nothing has been merged into {store} yet")
    return (totals.withColumn("category", F.explode(categories_from_counts()))
            .select("category", *KEY,
                    *[F.col(f"first.{c}").alias(c) for c in inv.FIRST_VALUE_COLUMNS],
                    inv.settle("amount_total", "amount_large").alias("vr_glosa"),
                    F.col("items").alias("total_items_factura"),
                    F.col("t1_items").alias("con_cc_y_con_fr"),
                    F.col("t2_items").alias("con_cc_y_sin_fr"),
                    F.col("t3_items").alias("sin_cc_y_sin_fr"),
                    F.col("t4_items").alias("sin_cc_y_con_fr")))


def category_changes(spark: SparkSession, store: str) -> DataFrame:
    """Invoices whose categories differ from the previous merged version, per version.

    Every committed version is compared with the one before it; an invoice
    first seen in a version is not a change. Categories are listed comma-separated
    in code order.
    """
    committed = current_version(spark, store)
    versions = spark.read.parquet(f"{store}/invoices").where(F.col("version") <= committed)
    cats = versions.select("version", *KEY,
                           F.concat_ws(",", F.array_sort(categories_from_counts()))
                           .alias("categories"))
    before = cats.select((F.col("version") + 1).alias("version"),
                         *[F.col(k).alias(f"_b_{k}") for k in KEY],
                         F.col("categories").alias("before"))
    cond = [F.col("version") == F.col("_b_version")] + \
        [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in KEY]
    joined = cats.join(before.withColumnRenamed("version", "_b_version"), cond)
    return (joined.where(F.col("before") != F.col("categories"))
            .select(F.col("version").cast("long").alias("version"), *KEY, "before",
                    F.col("categories").alias("after")))

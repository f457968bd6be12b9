"""Continuous jobs run once over a whole delivered table, as a stream.

Each job reads the table's Parquet files as a file stream, processes
everything available, stops, and returns its stored result. State and
outputs go to a fresh folder under the session's shared folder, so a run
never mixes with an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glosaflow.folders import run_folder
from glosaflow.sources import tables
from glosaflow.streaming import invoices as live
from glosaflow.streaming import merge
from glosaflow.streaming import workbooks as live_books


def _files_of(folder: str, table: str) -> str:
    """A pattern for the table's files, whether it is one file or a folder of part files."""
    return tables.table_path(folder, f"{{{table}}}")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return live.read_raw_stream(spark, _files_of(folder, tables.TEXT_ROWS))


def clean_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the text rows as a stream into the stored clean item table."""
    out = run_folder(spark, "clean_items")
    live.start_clean_items(_raw(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    return live.read_clean_items(spark, out)


def category_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five category counts, maintained over the text rows as a stream."""
    out = run_folder(spark, "category_counts")
    live.start_category_counts(_raw(spark, folder), f"{out}/counts",
                               f"{out}/_checkpoint").awaitTermination()
    return live.read_category_counts(spark, f"{out}/counts")


def invoice_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-invoice totals, maintained over the text rows as a stream."""
    out = run_folder(spark, "invoice_totals")
    live.start_invoice_totals(_raw(spark, folder), f"{out}/totals",
                              f"{out}/_checkpoint").awaitTermination()
    return live.read_invoice_totals(spark, f"{out}/totals")


def classify_invoices_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Item categories, maintained over the text rows as a stream."""
    out = run_folder(spark, "classify_invoices")
    live.start_classification(_raw(spark, folder), out, f"{out}/_checkpoint").awaitTermination()
    return live.read_classification(spark, out)


def workbook_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the delivered workbooks, ingested as a stream of files."""
    out = run_folder(spark, "workbook_ingest")
    files = live_books.read_listing_stream(spark, _files_of(folder, tables.WORKBOOKS), "*.parquet")
    live_books.start_ingest(files, out, f"{out}/_checkpoint").awaitTermination()
    return live_books.read_ingested_rows(spark, out)


def invoice_summary_merge(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Invoice summaries kept current by merging the export files in batches.

    The delivered files are split into ``batches`` groups of whole files by
    name; the groups are merged newest first and the first group is merged
    again, which changes nothing. The result equals the summaries computed
    over all rows at once.
    """
    raw = tables.read_text_rows(spark, folder)
    names = [r["_file"] for r in raw.select("_file").distinct().orderBy("_file").collect()]
    size = max(1, -(-len(names) // batches))
    groups = [names[i:i + size] for i in range(0, len(names), size)]
    target = run_folder(spark, "invoice_summary_merge")
    for group in list(reversed(groups)) + groups[:1]:
        chosen = spark.createDataFrame([(n,) for n in group], "_file string")
        merge.merge_batch(spark, target, merge.rows_of_files(raw, chosen))
    return merge.summaries(spark, target)


def category_changes_by_batch(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Invoices whose category changes as export files arrive in name order, per batch.

    The files are merged in ``batches`` groups of whole files, in name order
    as monthly deliveries arrive; each merged version is compared with the one
    before it.
    """
    raw = tables.read_text_rows(spark, folder)
    names = [r["_file"] for r in raw.select("_file").distinct().orderBy("_file").collect()]
    size = max(1, -(-len(names) // batches))
    target = run_folder(spark, "category_changes_by_batch")
    for i in range(0, len(names), size):
        chosen = spark.createDataFrame([(n,) for n in names[i:i + size]], "_file string")
        merge.merge_batch(spark, target, merge.rows_of_files(raw, chosen))
    return merge.category_changes(spark, target)

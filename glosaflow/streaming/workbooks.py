"""Ingesting spreadsheet files continuously as they land, each exactly once.

The file source never hands the same file to a query twice, and the stream
also drops any listing row whose path it has seen before, so a re-delivered
path is not read again. Every batch decodes its own files on the executors
and writes their rows and their inventory entries into that batch's
partition, which a replayed batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glosaflow.sources import workbook
from glosaflow.spec import WORKBOOK_FILES_SCHEMA
from glosaflow.streaming import store


def read_landing_stream(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbook files landing in ``folder`` as a stream of (path, content) rows."""
    return (spark.readStream.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def read_listing_stream(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Rows of binary-file listing tables landing in ``folder`` as Parquet, as a stream."""
    return (spark.readStream.schema(WORKBOOK_FILES_SCHEMA)
            .option("pathGlobFilter", pattern).parquet(folder))


def _publish(out: str):
    def publish(files: DataFrame, batch_id: int) -> None:
        sheets = workbook.decoded(files).persist()
        try:
            store.write_batch(workbook.rows_of(sheets), f"{out}/rows", batch_id)
            store.write_batch(workbook.inventory_of(sheets), f"{out}/inventory", batch_id)
        finally:
            sheets.unpersist()
    return publish


def start_ingest(files: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode every new file of the stream into raw item rows and an inventory entry."""
    fresh = files.select("path", "length", "content").dropDuplicates(["path"])
    writer = (fresh.writeStream.foreachBatch(_publish(out))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """All raw item rows ingested so far."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in workbook.INGEST_SCHEMA.fields)
    return store.read_batches(spark, f"{out}/rows", schema).drop(store.BATCH)


def read_ingest_inventory(spark: SparkSession, out: str) -> DataFrame:
    """Every file ingested so far with its status, rows and 1904 flag."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in workbook.INVENTORY_SCHEMA.fields)
    return store.read_batches(spark, f"{out}/inventory", schema).drop(store.BATCH)

"""Continuous jobs over streams of raw objection rows.

Rows may arrive in any order and batch sizes, with no time limit on late
items, so no watermark drops anything. Per-invoice totals are a native
streaming aggregation: Spark keeps them in its state store, checkpointed
with the query, so after a stop the query resumes from its last committed
batch and a replayed batch rebuilds the same state. The aggregation runs in
the JVM with partial aggregation before the shuffle, so a hot invoice
reaches its state as a few partial rows per batch.

* Invoice totals and item categories use update mode: each batch emits only
  the invoices it touched, and downstream tables take their new rows.
* The five category counts change by deltas: each batch carries the new
  counts of the invoices it touched together with its own items, whose
  difference gives the counts before the batch.

Outputs are written per batch (see :mod:`glosaflow.streaming.store`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glosaflow.operators import audit, cleaning
from glosaflow.operators import invoices as inv
from glosaflow.spec import CLEAN_SCHEMA, KEY, MIXED, RAW_TEXT_SCHEMA, STATES
from glosaflow.streaming import store

_COUNTS = ("items",) + tuple(f"{s.lower()}_items" for s in STATES)


def read_raw_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw text rows of the Parquet files landing in ``folder``, as a stream.

    Files matching ``pattern`` are picked up once each, however often the
    query is restarted.
    """
    reader = (spark.readStream.schema(RAW_TEXT_SCHEMA)
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def invoice_state(raw_stream: DataFrame) -> DataFrame:
    """Running per-invoice totals of a raw row stream.

    Columns: the key, ``items``, ``t1_items`` .. ``t4_items``, the exact
    decimal ``amount_total`` beside the sum of very large amounts ``amount_large``,
    and ``files``, the set of export files seen.
    """
    items = inv.with_item_state(cleaning.clean_text_rows(raw_stream))
    state = F.col("item_state")
    return items.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(state == s).alias(f"{s.lower()}_items") for s in STATES],
        inv.exact_total("vr_glosa").alias("amount_total"),
        inv.large_total("vr_glosa").alias("amount_large"),
        F.collect_set("_file").alias("files"))


def categories_from_counts(prefix: str = "", null_safe: bool = False) -> Column:
    """Categories of an invoice from its state counts; empty when it has no items."""
    nonzero = [F.when(F.col(f"{prefix}{s.lower()}_items") > 0, F.lit(s)) for s in STATES]
    present = F.filter(F.array(*nonzero), lambda x: x.isNotNull())
    pure = F.size(present) == 1
    own = F.array(present[0])
    mixed = F.array(F.lit(MIXED))
    if null_safe:
        cats = F.when(pure, own).otherwise(mixed)
    else:
        cats = (F.when(pure & inv.key_has_null(), F.array(present[0], F.lit(MIXED)))
                .when(pure, own).otherwise(mixed))
    return F.when(F.col(f"{prefix}items") > 0, cats).otherwise(F.array().cast("array<string>"))


COUNTS_SCHEMA = "category string, label string, invoices bigint, items bigint"

_STATE_COUNTS = tuple(f"{s.lower()}_items" for s in STATES)


def _count_changes(batch: DataFrame) -> DataFrame:
    """Invoice and item count changes per category caused by one batch.

    The batch holds the touched invoices' counts after it (``_kind`` =
    'invoice') and its own items (``_kind`` = 'item'); the counts before it
    are the difference, so no earlier state has to be read.
    """
    after = batch.where(F.col("_kind") == "invoice").select(*KEY, *_COUNTS)
    state = F.col("item_state")
    added = (batch.where(F.col("_kind") == "item").groupBy(*KEY)
             .agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(state == s).alias(f"_n_{s.lower()}") for s in STATES]))
    both = inv.join_on_key(after, added)
    before = both.select(*KEY, (F.col("items") - F.col("_n")).alias("before_items"),
                         *[(F.col(c) - F.col(f"_n_{c[:2]}")).alias(f"before_{c}")
                           for c in _STATE_COUNTS])
    gone = before.select(F.explode(categories_from_counts("before_")).alias("category"),
                         F.lit(-1).alias("invoices"), (-F.col("before_items")).alias("items"))
    came = after.select(F.explode(categories_from_counts()).alias("category"),
                        F.lit(1).alias("invoices"), F.col("items"))
    return (gone.unionByName(came).groupBy("category")
            .agg(F.sum("invoices").cast("long").alias("d_invoices"),
                 F.sum("items").cast("long").alias("d_items")))


def _publish_counts(path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_counts(batch, batch_id, path)
        finally:
            batch.unpersist()
    return publish


def _write_counts(batch: DataFrame, batch_id: int, path: str) -> None:
    spark = batch.sparkSession
    labels = F.broadcast(audit.category_label_table(spark))
    history = store.read_batches_if_any(spark, path, COUNTS_SCHEMA)
    last = None
    if history is not None:
        history = history.where(F.col(store.BATCH) < batch_id)
        last = history.agg(F.max(store.BATCH)).first()[0]
    zero = F.lit(0).cast("long")
    if last is None:
        previous = labels.select("category", zero.alias("invoices"), zero.alias("items"))
    else:
        previous = history.where(F.col(store.BATCH) == last).select(
            "category", "invoices", "items")
    current = (labels.join(previous, "category", "left")
               .join(_count_changes(batch), "category", "left")
               .select("category", "label",
                       (F.coalesce("invoices", zero) + F.coalesce("d_invoices", zero))
                       .alias("invoices"),
                       (F.coalesce("items", zero) + F.coalesce("d_items", zero))
                       .alias("items")))
    store.write_batch(current.coalesce(1), path, batch_id)


def start_category_counts(raw_stream: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the five category counts current; the full five rows are published per batch.

    Each batch carries the new counts of the invoices it touched and its own
    items, so the published counts change by deltas: the cost follows the
    batch, not the number of invoices seen so far.
    """
    items = inv.with_item_state(cleaning.clean_text_rows(raw_stream))
    state = F.col("item_state")
    counts = items.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(state == s).alias(f"{s.lower()}_items") for s in STATES])
    item_rows = items.select(F.lit("item").alias("_kind"), *KEY, "item_state")
    invoice_rows = counts.select(F.lit("invoice").alias("_kind"), *KEY, *_COUNTS)
    combined = item_rows.unionByName(invoice_rows, allowMissingColumns=True)
    writer = (combined.writeStream.foreachBatch(_publish_counts(out)).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_category_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest published five-row category count table."""
    rows = store.read_batches(spark, out, COUNTS_SCHEMA)
    last = rows.agg(F.max(store.BATCH).alias("_last"))
    return rows.join(last, F.col(store.BATCH) == F.col("_last")).select(
        "category", "label", "invoices", "items")


TOTALS_COLUMNS = (*KEY, "items", "t1_items", "t2_items", "t3_items", "t4_items", "amount", "files")


def _publish_totals(path: str):
    def publish(updates: DataFrame, batch_id: int) -> None:
        rows = updates.select(
            *KEY, *_COUNTS,
            inv.settle("amount_total", "amount_large").alias("amount"),
            F.size("files").cast("long").alias("files"))
        store.write_batch(rows, path, batch_id)
    return publish


def start_invoice_totals(raw_stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep per-invoice item, state and amount totals current as rows stream in."""
    writer = (invoice_state(raw_stream).writeStream
              .foreachBatch(_publish_totals(out)).outputMode("update")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_invoice_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current totals of every invoice seen so far."""
    schema = ("fc_serie string, fc_docn bigint, gl_docn bigint, items bigint, t1_items bigint, "
              "t2_items bigint, t3_items bigint, t4_items bigint, amount double, files bigint")
    return store.latest_by_key(store.read_batches(spark, out, schema), list(KEY)) \
        .select(*TOTALS_COLUMNS)


def _publish_classification(path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.write_batch(batch.where(F.col("_kind") == "item").select(
                "_file", "_row", *KEY, "item_state"), f"{path}/items", batch_id)
            store.write_batch(batch.where(F.col("_kind") == "invoice").select(
                *KEY, "categories"), f"{path}/invoices", batch_id)
        finally:
            batch.unpersist()
    return publish


def start_classification(raw_stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep item categories current: items are appended, invoice categories replaced.

    An invoice whose category changes gets a new category row in the batch
    that changed it; earlier rows of that invoice stop counting, which
    retracts its items' old categories.
    """
    items = inv.with_item_state(cleaning.clean_text_rows(raw_stream))
    updates = invoice_state(raw_stream)
    item_rows = items.select(F.lit("item").alias("_kind"), "_file", "_row", *KEY, "item_state",
                             F.lit(None).cast("array<string>").alias("categories"))
    invoice_rows = updates.select(F.lit("invoice").alias("_kind"),
                                  F.lit(None).cast("string").alias("_file"),
                                  F.lit(None).cast("long").alias("_row"), *KEY,
                                  F.lit(None).cast("string").alias("item_state"),
                                  categories_from_counts().alias("categories"))
    combined = item_rows.unionByName(invoice_rows)
    writer = (combined.writeStream.foreachBatch(_publish_classification(out))
              .outputMode("update").option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_classification(spark: SparkSession, out: str) -> DataFrame:
    """Current (item, category) rows: stored items joined to their invoice's latest categories."""
    items = store.read_batches(
        spark, f"{out}/items",
        "_file string, _row bigint, fc_serie string, fc_docn bigint, gl_docn bigint, "
        "item_state string").drop(store.BATCH)
    cats = store.latest_by_key(store.read_batches(
        spark, f"{out}/invoices",
        "fc_serie string, fc_docn bigint, gl_docn bigint, categories array<string>"), list(KEY))
    return (inv.join_on_key(items, cats)
            .select("_file", "_row", *KEY, "item_state",
                    F.explode("categories").alias("category")))


def _publish_clean(path: str):
    def publish(raw: DataFrame, batch_id: int) -> None:
        raw = raw.persist()
        try:
            store.write_batch(cleaning.clean_text_rows(raw), f"{path}/clean", batch_id)
            store.write_batch(cleaning.cleaning_rejects(raw), f"{path}/rejects", batch_id)
        finally:
            raw.unpersist()
    return publish


def start_clean_items(raw_stream: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Clean rows as they arrive into the clean table, rejects into a quarantine table."""
    writer = (raw_stream.writeStream.foreachBatch(_publish_clean(out))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_clean_items(spark: SparkSession, out: str) -> DataFrame:
    """The stored clean item table."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)
    return store.read_batches(spark, f"{out}/clean", schema).drop(store.BATCH)


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The stored quarantine of rejected rows."""
    return store.read_batches(spark, f"{out}/rejects",
                              "_file string, _row bigint, estatus1 string, reason string") \
        .drop(store.BATCH)

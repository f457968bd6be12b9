"""Exactly-once outputs of micro-batch jobs, kept as per-batch partitions.

Each micro-batch writes its rows into the partition ``batch_id=N`` of an
output folder, replacing only that partition. A batch that Spark replays
after a failure therefore replaces its own earlier, possibly partial, rows
instead of adding to them; together with the query checkpoint this makes
every output exactly-once across stops and restarts.

Tables whose rows change over time are read merge-on-read: the current row
of a key is the one from the latest batch that wrote the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing only that partition."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema_hint: str | None = None) -> DataFrame:
    """Every row written so far, with its ``batch_id``."""
    reader = spark.read
    if schema_hint:
        reader = reader.schema(f"{schema_hint}, {BATCH} long")
    return reader.parquet(path)


def read_batches_if_any(spark: SparkSession, path: str, schema_hint: str) -> DataFrame | None:
    """Like :func:`read_batches`, or None while no batch has been written yet."""
    try:
        return read_batches(spark, path, schema_hint)
    except AnalysisException:
        return None


def latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of the latest batch that wrote each key (keys compare null-equal)."""
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")) \
        .drop("_latest", BATCH)

"""Intermediate tables in the session's shared folder, which outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from glosaflow.folders import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

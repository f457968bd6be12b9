"""Fresh folders for intermediate results, under the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's shared folder.

    That is the folder in ``spark.checkpoint.dir``, or the one set on the
    context. Without either, a local session uses the SQL warehouse folder and
    a cluster is refused, since its executors would write to their own disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/glosaflow-runs/{job}/{uuid.uuid4().hex}"

"""Outputs that are replaced whole: written aside first, then published through a manifest.

A published folder holds ``versions``, a folder for each run, and ``manifest``, a
small table that gains a row once a version is complete. Readers take the
version of the last row, so a run that fails leaves the earlier output as it was.
Old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MANIFEST = "number long, version string"


def _latest(spark: SparkSession, out: str) -> tuple[int, str | None]:
    try:
        last = spark.read.schema(MANIFEST).json(f"{out}/manifest").orderBy(F.desc("number"), F.desc("version")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, last.version) if last else (0, None)


def publish(spark: SparkSession, out: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh folder, then make it the current version of ``out``; returns that folder."""
    version = uuid.uuid4().hex
    write(f"{out}/versions/{version}")
    number = _latest(spark, out)[0] + 1
    spark.createDataFrame([(number, version)], MANIFEST).coalesce(1).write.mode("append").json(f"{out}/manifest")
    return f"{out}/versions/{version}"


def current(spark: SparkSession, out: str) -> str:
    """Folder of the current version of ``out``."""
    version = _latest(spark, out)[1]
    if version is None:
        raise FileNotFoundError(f"nothing was published under {out}")
    return f"{out}/versions/{version}"

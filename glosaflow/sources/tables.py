"""Readers for the delivered tables, with their schemas checked up front.

Each reader takes the folder that holds the tables (any Hadoop path), reads
one Parquet table and fails before any job starts when a column is missing
or mistyped. Column pruning and filters reach the Parquet scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from glosaflow.spec import (
    RAW_TEXT_SCHEMA,
    RAW_TYPED_SCHEMA,
    WORKBOOK_FILES_SCHEMA,
    check_schema,
)

TEXT_ROWS = "glosa_rows"
TYPED_ROWS = "glosa_rows_typed"
WORKBOOKS = "glosa_workbooks"
WORKBOOKS_RESENT = "glosa_workbooks_resent"
DELIVERIES = "glosa_deliveries"

_DATE_LIKE = (T.TimestampNTZType(), T.TimestampType(), T.DateType())


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_text_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of text-typed export sheets."""
    df = read_table(spark, folder, TEXT_ROWS)
    check_schema(df, RAW_TEXT_SCHEMA, TEXT_ROWS,
                 accept={"gl_fecha": _DATE_LIKE, "fecha_gl": _DATE_LIKE})
    return df


def read_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of sheets whose cells came out numeric."""
    df = read_table(spark, folder, TYPED_ROWS)
    check_schema(df, RAW_TYPED_SCHEMA, TYPED_ROWS,
                 accept={"gl_fecha": _DATE_LIKE, "fecha_gl": _DATE_LIKE})
    return df


def read_workbook_files(spark: SparkSession, folder: str, name: str = WORKBOOKS) -> DataFrame:
    """A binary-file listing of delivered workbooks, as a table."""
    df = read_table(spark, folder, name)
    check_schema(df, WORKBOOK_FILES_SCHEMA, name,
                 accept={"modificationTime": (T.TimestampNTZType(),)})
    return df


def list_workbook_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """A binary-file listing of the workbooks under ``path`` (recursive)."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true")
            .load(path))

"""The job of the filing desk: one worklist per payer of what is still to be filed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosaflow.operators import worklists
from glosaflow.plans import sql
from glosaflow.plans.filing import clean_rows
from glosaflow.plans.published import publish


def payer_filing_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer, the invoices with unfiled items, oldest objection first, with a running amount."""
    return worklists.filing_worklists(clean_rows(spark, folder))


PAYER_KEY_SQL = r"lower(trim(regexp_replace(nfc_normalize(nom_terce), '\s+', ' ', 'g'), ' '))"

PAYER_FILING_WORKLISTS_SQL = f"""
WITH {sql.CLEAN_CTE},
invoices AS (
  SELECT {PAYER_KEY_SQL} AS payer_key, fc_serie, fc_docn, gl_docn, min(gl_fecha) AS oldest_objection,
         count(*) AS open_items, count(*) FILTER (WHERE gr_docn <> 0) AS account_items,
         sum(CAST(vr_glosa AS DECIMAL(38,10))) AS total
  FROM clean WHERE fecha_rep IS NULL GROUP BY ALL)
SELECT payer_key, row_number() OVER w AS position, fc_serie, fc_docn, gl_docn, oldest_objection, open_items, account_items,
       CAST(round(total, 6) AS DOUBLE) AS open_amount, CAST(round(sum(total) OVER w, 6) AS DOUBLE) AS running_amount
FROM invoices
WINDOW w AS (PARTITION BY payer_key ORDER BY oldest_objection NULLS LAST, fc_serie NULLS FIRST, fc_docn NULLS FIRST,
             gl_docn NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""


def write_worklists(lists: DataFrame, out: str) -> None:
    """Write one folder per payer, its rows in order of position, file by file.

    A folder is named after the payer, shortened to safe characters, and a
    checksum of the full name that keeps similar payers apart.
    """
    name = F.coalesce("payer_key", F.lit("no payer"))
    short = F.regexp_replace(F.substring(name, 1, 60), "[^a-z0-9]+", "-")
    mark = F.when(F.col("payer_key").isNull(), "none").otherwise(F.substring(F.sha2(name, 256), 1, 12))
    (lists.withColumn("payer", F.concat_ws("_", short, mark))
     .repartitionByRange("payer", "position").sortWithinPartitions("payer", "position")
     .write.partitionBy("payer").parquet(out))


def run_payer_worklists(items: DataFrame, out: str) -> str:
    """Clean items to published worklists, which replace the earlier ones whole; returns their folder."""
    return publish(items.sparkSession, out, lambda folder: write_worklists(worklists.filing_worklists(items), folder))

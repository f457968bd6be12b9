"""Data-quality jobs: what cleaning loses, copies, spellings and key anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glosaflow.operators import cleaning, quality
from glosaflow.plans import sql
from glosaflow.plans.filing import clean_rows
from glosaflow.sources import tables


def cleaning_value_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Present raw values of kept rows that the clean rules cannot parse."""
    return cleaning.text_value_losses(tables.read_text_rows(spark, folder))


def _docn_lost(col: str) -> str:
    t = f"replace({col}, '.', '')"
    return (f"({col} IS NOT NULL AND trim({col}, ' ') <> '' AND "
            f"(NOT regexp_full_match({t}, '[+-]?[0-9]+') OR TRY_CAST({t} AS BIGINT) IS NULL))")


_AMOUNT_LOST = "(vr_glosa IS NOT NULL AND trim(vr_glosa, ' ') <> '' AND (" \
    + sql.AMOUNT_VALUE + ") IS NULL)"
_FILING_LOST = ("(fecha_rep IS NOT NULL AND trim(fecha_rep, ' ') <> '' AND "
                "NOT contains(fecha_rep, '  -   -') AND (" + sql.FILING_PARSED + ") IS NULL)")

CLEANING_VALUE_LOSSES_SQL = f"""
WITH kept AS (SELECT * FROM glosa_rows WHERE {sql.VALID})
SELECT _file, _row, 'fc_docn' AS "column", fc_docn AS raw FROM kept WHERE {_docn_lost('fc_docn')}
UNION ALL SELECT _file, _row, 'gl_docn', gl_docn FROM kept WHERE {_docn_lost('gl_docn')}
UNION ALL SELECT _file, _row, 'vr_glosa', vr_glosa FROM kept WHERE {_AMOUNT_LOST}
UNION ALL SELECT _file, _row, 'gr_docn', gr_docn FROM kept WHERE {_docn_lost('gr_docn')}
UNION ALL SELECT _file, _row, 'fecha_rep', fecha_rep FROM kept WHERE {_FILING_LOST}
"""


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, unparsable and distinct values of each raw text column."""
    return cleaning.column_quality_profile(tables.read_text_rows(spark, folder))


def _profile_sql(col: str, unparsable: str) -> str:
    return f"""SELECT '{col}' AS "column", count(*) AS rows,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}, ' ') = '') AS blanks,
  count(*) FILTER (WHERE {unparsable}) AS unparsable,
  count(DISTINCT {col}) AS distinct_values FROM glosa_rows"""


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("fc_serie", "FALSE"),
    _profile_sql("fc_docn", _docn_lost("fc_docn")),
    _profile_sql("gl_docn", _docn_lost("gl_docn")),
    _profile_sql("nom_terce", "FALSE"),
    _profile_sql("vr_glosa", _AMOUNT_LOST),
    _profile_sql("estatus1", "(estatus1 IS NOT NULL AND trim(estatus1, ' ') <> '' "
                             f"AND NOT {sql.VALID})"),
    _profile_sql("gr_docn", _docn_lost("gr_docn")),
    _profile_sql("fecha_rep", _FILING_LOST),
])


def duplicate_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of raw rows delivered more than once with identical content."""
    return quality.duplicate_item_rows(tables.read_text_rows(spark, folder))


_CONTENT = ("gl_fecha, fc_serie, fc_docn, gl_docn, nom_terce, vr_glosa, estatus1, fecha_gl, "
            "gr_docn, fecha_rep, observacion")

DUPLICATE_ITEM_ROWS_SQL = f"""
SELECT first(_file ORDER BY _file, _row) AS first_file,
       first(_row ORDER BY _file, _row) AS first_row,
       count(*) AS copies, count(DISTINCT _file) AS files
FROM glosa_rows GROUP BY {_CONTENT} HAVING count(*) >= 2
"""


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, kept, rejected, value losses and repeats."""
    return quality.file_quality_summary(tables.read_text_rows(spark, folder))


FILE_QUALITY_SUMMARY_SQL = f"""
WITH losses AS ({CLEANING_VALUE_LOSSES_SQL}),
ranked AS (
  SELECT _file, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY _file, _row) AS rn
  FROM glosa_rows
),
rep AS (SELECT _file, count(*) FILTER (WHERE rn > 1) AS repeats FROM ranked GROUP BY _file),
lossn AS (SELECT _file, count(*) AS n FROM losses GROUP BY _file)
SELECT g._file, count(*) AS rows,
  count(*) FILTER (WHERE {sql.VALID}) AS kept,
  count(*) FILTER (WHERE estatus1 IS NULL OR NOT {sql.VALID}) AS rejected,
  CAST(COALESCE(any_value(lossn.n), 0) AS BIGINT) AS value_losses,
  CAST(any_value(rep.repeats) AS BIGINT) AS repeats,
  min(CAST(gl_fecha AS DATE)) AS first_objection, max(CAST(gl_fecha AS DATE)) AS last_objection
FROM glosa_rows g LEFT JOIN lossn USING (_file) LEFT JOIN rep USING (_file)
GROUP BY g._file
"""


def date_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean items answered or filed before their objection date."""
    return quality.date_order_violations(clean_rows(spark, folder))


DATE_ORDER_VIOLATIONS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT _file, _row, 'response_before_objection' AS kind,
       CAST(gl_fecha - fecha_gl AS INTEGER) AS days FROM clean WHERE fecha_gl < gl_fecha
UNION ALL
SELECT _file, _row, 'filed_before_objection', CAST(gl_fecha - fecha_rep AS INTEGER)
FROM clean WHERE fecha_rep < gl_fecha
"""


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings that clean to the same invoice or patient number."""
    return quality.key_spelling_variants(tables.read_text_rows(spark, folder))


def _spelling_sql(col: str) -> str:
    t = f"replace({col}, '.', '')"
    return f"""SELECT '{col}' AS "column",
    CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END
      AS clean_value, {col} AS raw
  FROM glosa_rows WHERE {sql.VALID}"""


KEY_SPELLING_VARIANTS_SQL = f"""
WITH s AS ({_spelling_sql('fc_docn')} UNION ALL {_spelling_sql('gl_docn')}),
c AS (SELECT "column", clean_value, raw, count(*) AS rows FROM s
      WHERE clean_value IS NOT NULL GROUP BY ALL)
SELECT "column", clean_value, raw, rows FROM c
QUALIFY count(*) OVER (PARTITION BY "column", clean_value) >= 2
"""


def payer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payer spellings that differ only in case, spaces or accent encoding."""
    return quality.payer_name_variants(tables.read_text_rows(spark, folder))


PAYER_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT nom_terce AS raw, count(*) AS rows FROM glosa_rows
           WHERE nom_terce IS NOT NULL GROUP BY nom_terce),
k AS (SELECT lower(trim(regexp_replace(nfc_normalize(raw), '\s+', ' ', 'g'), ' ')) AS payer_key,
             raw, rows FROM n)
SELECT payer_key, raw, rows FROM k QUALIFY count(*) OVER (PARTITION BY payer_key) >= 2
"""


def series_split_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices split apart only by the case or spaces of their series text."""
    return quality.series_split_invoices(clean_rows(spark, folder))


SERIES_SPLIT_INVOICES_SQL = f"""
WITH {sql.CLEAN_CTE},
k AS (SELECT fc_serie, fc_docn, gl_docn, upper(trim(fc_serie, ' ')) AS series_norm,
             count(*) AS items
      FROM clean WHERE fc_serie IS NOT NULL AND fc_docn IS NOT NULL AND gl_docn IS NOT NULL
      GROUP BY fc_serie, fc_docn, gl_docn)
SELECT fc_serie, fc_docn, gl_docn, series_norm, items FROM k
QUALIFY count(*) OVER (PARTITION BY series_norm, fc_docn, gl_docn) >= 2
"""


def invoice_label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice labels shared by different invoice keys."""
    return quality.invoice_label_collisions(clean_rows(spark, folder))


INVOICE_LABEL_COLLISIONS_SQL = f"""
WITH {sql.CLEAN_CTE},
k AS (SELECT Factura, fc_serie, fc_docn, gl_docn, count(*) AS items FROM clean
      WHERE Factura IS NOT NULL GROUP BY Factura, fc_serie, fc_docn, gl_docn)
SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY Factura) >= 2
"""


def split_invoices_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose items came in two or more export files."""
    return quality.split_invoices_across_files(clean_rows(spark, folder))


SPLIT_INVOICES_ACROSS_FILES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT fc_serie, fc_docn, gl_docn, count(DISTINCT _file) AS files, count(*) AS items,
       min(_file) AS first_file, max(_file) AS last_file
FROM clean GROUP BY fc_serie, fc_docn, gl_docn HAVING count(DISTINCT _file) >= 2
"""


def null_key_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices with a missing key part, which the default counts twice when pure."""
    return quality.null_key_invoices(clean_rows(spark, folder))


NULL_KEY_INVOICES_SQL = f"""
WITH {sql.CLEAN_CTE}, s AS (SELECT *, {sql.STATE} AS item_state FROM clean)
SELECT fc_serie, fc_docn, gl_docn,
       concat_ws(',', CASE WHEN fc_serie IS NULL THEN 'fc_serie' END,
                 CASE WHEN fc_docn IS NULL THEN 'fc_docn' END,
                 CASE WHEN gl_docn IS NULL THEN 'gl_docn' END) AS null_parts,
       count(*) AS items, min(item_state) = max(item_state) AS pure
FROM s WHERE fc_serie IS NULL OR fc_docn IS NULL OR gl_docn IS NULL
GROUP BY fc_serie, fc_docn, gl_docn
"""

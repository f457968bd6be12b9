"""Jobs of the filing report over the text-typed export rows.

Every job takes a session and the folder holding the delivered tables and
returns a lazy DataFrame; nothing runs until the caller acts on it. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosaflow.operators import arrivals, audit, cleaning, report
from glosaflow.operators import invoices as inv
from glosaflow.plans import sql
from glosaflow.sources import tables
from glosaflow.spec import KEY


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean items of the text-typed rows under ``folder``."""
    return cleaning.clean_text_rows(tables.read_text_rows(spark, folder))


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text rows to typed clean items: valid statuses, parsed values."""
    return clean_rows(spark, folder)


CLEAN_ITEMS_SQL = f"WITH {sql.CLEAN_CTE} SELECT * FROM clean"


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows dropped by the status filter, with the reason."""
    return cleaning.cleaning_rejects(tables.read_text_rows(spark, folder))


CLEANING_REJECTS_SQL = """
SELECT _file, _row, estatus1,
  CASE WHEN estatus1 IS NULL THEN 'null_status'
       WHEN trim(estatus1, ' ') = '' THEN 'empty_status'
       WHEN trim(estatus1, ' ') IN ('AI', 'C1', 'C2', 'C3', 'CO') THEN 'padded_status'
       WHEN upper(trim(estatus1, ' ')) IN ('AI', 'C1', 'C2', 'C3', 'CO') THEN 'case_status'
       ELSE 'unknown_status' END AS reason
FROM glosa_rows
WHERE estatus1 IS NULL OR estatus1 NOT IN ('AI', 'C1', 'C2', 'C3', 'CO')
"""


_CLASSIFIED_COLUMNS = ("_file", "_row", *KEY, "item_state", "category")


def classify_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean item under its invoice's category; null-key pure invoices twice."""
    return inv.classify_items(clean_rows(spark, folder)).select(*_CLASSIFIED_COLUMNS)


CLASSIFY_INVOICES_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte()}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, item_state, category FROM classified
"""


def classify_invoices_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean item under exactly one category, keys compared null-safely."""
    return (inv.classify_items(clean_rows(spark, folder), null_safe=True)
            .select(*_CLASSIFIED_COLUMNS))


CLASSIFY_INVOICES_NULL_SAFE_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte(null_safe=True)}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, item_state, category FROM classified
"""


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices and items per category, all five, zeros included."""
    return audit.category_counts(clean_rows(spark, folder))


def _category_counts_sql(null_safe: bool) -> str:
    return f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte(null_safe=null_safe)}, {sql.LABELS_CTE},
per AS (
  SELECT category, count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS invoices,
         count(*) AS items
  FROM classified GROUP BY category
)
SELECT l.category, l.label, CAST(COALESCE(p.invoices, 0) AS BIGINT) AS invoices,
       CAST(COALESCE(p.items, 0) AS BIGINT) AS items
FROM labels l LEFT JOIN per p USING (category)
"""


CATEGORY_COUNTS_SQL = _category_counts_sql(False)


def category_counts_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Category counts under null-safe keys, which partition the invoices."""
    return audit.category_counts(clean_rows(spark, folder), null_safe=True)


CATEGORY_COUNTS_NULL_SAFE_SQL = _category_counts_sql(True)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices against the category sums, in both key modes."""
    return audit.reconcile_counts(clean_rows(spark, folder))


RECONCILE_COUNTS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte(name="dflt")},
{sql.classified_cte(null_safe=True, name="safe")},
total AS (SELECT count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS n FROM clean),
dsum AS (SELECT count(*) AS n FROM (SELECT DISTINCT category, fc_serie, fc_docn, gl_docn
                                    FROM dflt)),
ssum AS (SELECT count(*) AS n FROM (SELECT DISTINCT category, fc_serie, fc_docn, gl_docn
                                    FROM safe))
SELECT CAST(total.n AS BIGINT) AS total_invoices, CAST(dsum.n AS BIGINT) AS category_sum,
       total.n = dsum.n AS ok, CAST(ssum.n AS BIGINT) AS category_sum_null_safe,
       total.n = ssum.n AS ok_null_safe
FROM total, dsum, ssum
"""


def invoice_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per (category, invoice): counts, first values, amount."""
    items = inv.with_item_state(clean_rows(spark, folder))
    return inv.invoice_summaries(inv.invoice_rollup(items))


INVOICE_SUMMARIES_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte()}, {sql.summaries_cte()}
SELECT category, fc_serie, fc_docn, gl_docn, Factura, nom_terce, gl_fecha, fecha_gl, fecha_rep,
       vr_glosa, total_items_factura, con_cc_y_con_fr, con_cc_y_sin_fr, sin_cc_y_sin_fr,
       sin_cc_y_con_fr
FROM summaries
"""


def summary_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows and item rows of every category of the report."""
    return report.summary_detail(clean_rows(spark, folder))


def summary_detail_sql(null_safe: bool = False, clean_cte: str = sql.CLEAN_CTE) -> str:
    """Reference SQL of the summary and detail rows, as a relation ``sd``."""
    return f"""
WITH {clean_cte}, {sql.classified_cte(null_safe=null_safe)}, {sql.summaries_cte()},
sd AS (
  SELECT category, fc_serie, fc_docn, Factura, gl_docn, nom_terce, gl_fecha, fecha_gl,
         fecha_rep, CAST(NULL AS BIGINT) AS gr_docn, CAST(NULL AS VARCHAR) AS estatus1,
         vr_glosa, 'Resumen Factura' AS tipo_de_fila, total_items_factura, con_cc_y_con_fr,
         con_cc_y_sin_fr, sin_cc_y_sin_fr, sin_cc_y_con_fr,
         CAST(NULL AS VARCHAR) AS _file, CAST(NULL AS BIGINT) AS _row
  FROM summaries
  UNION ALL
  SELECT category, fc_serie, fc_docn, Factura, gl_docn, nom_terce, gl_fecha, fecha_gl,
         fecha_rep, gr_docn, estatus1, vr_glosa, 'Detalle Ítem', NULL, NULL, NULL, NULL, NULL,
         _file, _row
  FROM classified
)"""


SUMMARY_DETAIL_SQL = f"{summary_detail_sql()} SELECT * FROM sd"


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each report row's gap-free position within its category."""
    rows = report.with_report_positions(report.summary_detail(clean_rows(spark, folder)))
    return rows.select("category", *KEY, "tipo_de_fila", "_file", "_row", "position")


REPORT_ORDER_SQL = f"""{summary_detail_sql()}
SELECT category, fc_serie, fc_docn, gl_docn, tipo_de_fila, _file, _row,
       row_number() OVER (PARTITION BY category ORDER BY fc_serie NULLS FIRST,
         fc_docn NULLS FIRST, gl_docn NULLS FIRST, tipo_de_fila <> 'Resumen Factura',
         _file NULLS FIRST, _row NULLS FIRST) AS position
FROM sd
"""


def filing_report_sql(null_safe: bool = False, clean_cte: str = sql.CLEAN_CTE) -> str:
    """Reference SQL of the positioned filing report over the clean items ``clean_cte``."""
    return f"""{summary_detail_sql(null_safe, clean_cte)}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY fc_serie NULLS FIRST,
         fc_docn NULLS FIRST, gl_docn NULLS FIRST, tipo_de_fila <> 'Resumen Factura',
         _file NULLS FIRST, _row NULLS FIRST) AS position,
       fc_serie AS serie, fc_docn AS n_factura, Factura AS factura,
       gl_docn AS no_paciente_gl_docn, nom_terce AS entidad, gl_fecha AS fecha_objecion,
       fecha_gl AS fecha_contestacion, fecha_rep AS fecha_radicado,
       nullif(gr_docn, 0) AS cuenta_de_cobro, estatus1 AS estatus, vr_glosa AS valor_glosa,
       tipo_de_fila, total_items_factura, con_cc_y_con_fr, con_cc_y_sin_fr, sin_cc_y_sin_fr,
       sin_cc_y_con_fr
FROM sd
"""


def filing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The positioned filing report of the text rows, under output column names."""
    return report.filing_report(clean_rows(spark, folder))


FILING_REPORT_SQL = filing_report_sql()


def filing_report_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The filing report with null-safe invoice keys."""
    return report.filing_report(clean_rows(spark, folder), null_safe=True)


FILING_REPORT_NULL_SAFE_SQL = filing_report_sql(null_safe=True)


def filing_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """The filing report as display text, keyed by sheet name."""
    return report.export_text(report.filing_report(clean_rows(spark, folder)))


def pure_invoice_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose items all share one state, with that state."""
    rollup = inv.invoice_rollup(inv.with_item_state(clean_rows(spark, folder)))
    return rollup.where(inv.is_pure()).select(*KEY, F.col("lo_state").alias("state"), "items")


PURE_INVOICE_KEYS_SQL = f"""
WITH {sql.CLEAN_CTE}, staged AS (SELECT *, {sql.STATE} AS item_state FROM clean)
SELECT fc_serie, fc_docn, gl_docn, min(item_state) AS state, count(*) AS items
FROM staged GROUP BY fc_serie, fc_docn, gl_docn HAVING min(item_state) = max(item_state)
"""


def mixed_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    """The inconsistency list: items whose key matches no pure invoice key."""
    classified = inv.classify_items(clean_rows(spark, folder))
    return (classified.where(F.col("category") == "T5")
            .select("_file", "_row", *KEY, "nom_terce", "vr_glosa", "estatus1", "gr_docn",
                    "fecha_rep", "item_state"))


MIXED_INVOICE_ITEMS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte()}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, nom_terce, vr_glosa, estatus1, gr_docn,
       fecha_rep, item_state
FROM classified WHERE category = 'T5'
"""


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: items, items per state, exact amount and source files."""
    items = inv.with_item_state(clean_rows(spark, folder))
    state = F.col("item_state")
    return items.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(state == s).alias(f"t{i}_items") for i, s in enumerate(("T1", "T2", "T3", "T4"), 1)],
        inv.exact_sum("vr_glosa").alias("amount"),
        F.count_distinct("_file").alias("files"))


INVOICE_TOTALS_SQL = f"""
WITH {sql.CLEAN_CTE}, staged AS (SELECT *, {sql.STATE} AS item_state FROM clean)
SELECT fc_serie, fc_docn, gl_docn, count(*) AS items,
       count(*) FILTER (WHERE item_state = 'T1') AS t1_items,
       count(*) FILTER (WHERE item_state = 'T2') AS t2_items,
       count(*) FILTER (WHERE item_state = 'T3') AS t3_items,
       count(*) FILTER (WHERE item_state = 'T4') AS t4_items,
       {sql.exact_sum()} AS amount, count(DISTINCT _file) AS files
FROM staged GROUP BY fc_serie, fc_docn, gl_docn
"""


def invoice_first_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice, the values of its first item in source order, nulls kept."""
    items = clean_rows(spark, folder)
    first = inv.first_item(*inv.FIRST_VALUE_COLUMNS).alias("first")
    return (items.groupBy(*KEY).agg(first)
            .select(*KEY, F.col("first._file").alias("first_file"),
                    F.col("first._row").alias("first_row"),
                    *[F.col(f"first.{c}").alias(c) for c in inv.FIRST_VALUE_COLUMNS]))


INVOICE_FIRST_VALUES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT fc_serie, fc_docn, gl_docn, first(_file ORDER BY _file, _row) AS first_file,
       first(_row ORDER BY _file, _row) AS first_row,
       first(Factura ORDER BY _file, _row) AS Factura,
       first(nom_terce ORDER BY _file, _row) AS nom_terce,
       first(gl_fecha ORDER BY _file, _row) AS gl_fecha,
       first(fecha_gl ORDER BY _file, _row) AS fecha_gl,
       first(fecha_rep ORDER BY _file, _row) AS fecha_rep
FROM clean GROUP BY fc_serie, fc_docn, gl_docn
"""


def payer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer: distinct invoices against the default category sum, and the double counts."""
    return audit.payer_reconciliation(clean_rows(spark, folder))


PAYER_RECONCILIATION_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.classified_cte()},
inv AS (SELECT fc_serie, fc_docn, gl_docn, first(nom_terce ORDER BY _file, _row) AS payer
        FROM clean GROUP BY fc_serie, fc_docn, gl_docn),
per_cat AS (SELECT DISTINCT category, fc_serie, fc_docn, gl_docn FROM classified),
cnt AS (SELECT fc_serie, fc_docn, gl_docn, count(*) AS n FROM per_cat GROUP BY ALL)
SELECT payer, count(*) AS invoices, CAST(sum(n) AS BIGINT) AS category_sum,
       count(*) FILTER (WHERE n = 2) AS double_counted, count(*) = sum(n) AS ok
FROM inv JOIN cnt ON inv.fc_serie IS NOT DISTINCT FROM cnt.fc_serie
  AND inv.fc_docn IS NOT DISTINCT FROM cnt.fc_docn
  AND inv.gl_docn IS NOT DISTINCT FROM cnt.gl_docn
GROUP BY payer
"""


def payer_monthly_trend_of_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer and objection month, the invoices counted under two categories."""
    return audit.monthly_double_counts(clean_rows(spark, folder))


PAYER_MONTHLY_TREND_OF_DOUBLE_COUNTS_SQL = f"""
WITH {sql.CLEAN_CTE},
inv AS (SELECT fc_serie IS NULL OR fc_docn IS NULL OR gl_docn IS NULL AS no_key,
               count(DISTINCT {sql.STATE}) = 1 AS pure,
               arg_min(row(nom_terce), (_file, _row)) AS payer, arg_min(row(gl_fecha), (_file, _row)) AS day
        FROM clean GROUP BY fc_serie, fc_docn, gl_docn)
SELECT payer[1] AS payer, CAST(date_trunc('month', day[1]) AS DATE) AS month, count(*) AS invoices,
       count(*) FILTER (WHERE no_key) AS null_key_invoices, count(*) FILTER (WHERE no_key AND pure) AS double_counted,
       count(*) FILTER (WHERE no_key AND pure) / count(*) AS double_counted_share
FROM inv GROUP BY 1, 2"""


def filing_delay_by_category_transition(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the first and the late item of invoices that become mixed."""
    return arrivals.transition_delays(clean_rows(spark, folder), tables.read_table(spark, folder, tables.DELIVERIES))


FILING_DELAY_BY_CATEGORY_TRANSITION_SQL = f"""
WITH {sql.CLEAN_CTE},
logged AS (SELECT _file, CAST(min(delivered_at) AS DATE) AS arrived FROM glosa_deliveries
           WHERE delivered_at IS NOT NULL GROUP BY _file),
items AS (SELECT clean.*, {sql.STATE} AS item_state, arrived,
                 min(arrived) OVER (PARTITION BY fc_serie, fc_docn, gl_docn) AS first_day
          FROM clean JOIN logged USING (_file)),
began AS (SELECT *, min(CASE WHEN arrived = first_day THEN item_state END) OVER k AS lo,
                    max(CASE WHEN arrived = first_day THEN item_state END) OVER k AS hi
          FROM items WINDOW k AS (PARTITION BY fc_serie, fc_docn, gl_docn)),
late AS (SELECT lo AS from_state, item_state AS late_state, arrived - first_day AS days,
                row_number() OVER (PARTITION BY fc_serie, fc_docn, gl_docn ORDER BY arrived, _file, _row) AS n
         FROM began WHERE lo = hi AND item_state <> lo)
SELECT from_state, late_state, count(*) AS invoices, min(days) AS min_days,
       quantile_disc(days, 0.5) AS median_days, avg(days) AS mean_days, max(days) AS max_days
FROM late WHERE n = 1 GROUP BY from_state, late_state"""

"""Business views of the filing data: payers, months, amounts, top-k and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glosaflow.operators import analytics, audit, linking, sketches
from glosaflow.operators import invoices as inv
from glosaflow.plans import sql
from glosaflow.plans.filing import clean_rows

_CLEAN = sql.CLEAN_CTE


def invoice_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invoice of the text rows: counts, states, amount, first values."""
    return inv.invoice_rollup(inv.with_item_state(clean_rows(spark, folder)))


def summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice summaries (default keys) of the text rows."""
    return inv.invoice_summaries(invoice_rollup(spark, folder))


# Reference SQL prefix defining the relation ``summaries`` over glosa_rows.
SUMMARIES_WITH = f"WITH {_CLEAN}, {sql.classified_cte()}, {sql.summaries_cte()}"


def payer_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer spelling and category: invoices, items and objected amount."""
    return analytics.payer_category_summary(clean_rows(spark, folder))


PAYER_CATEGORY_SUMMARY_SQL = f"""
WITH {_CLEAN}, {sql.classified_cte()}
SELECT nom_terce AS payer, category, count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS invoices,
       count(*) AS items, {sql.exact_sum()} AS amount
FROM classified GROUP BY nom_terce, category
"""


def payer_mixed_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer of each invoice's first item: the share of mixed invoices."""
    return analytics.payer_mixed_rate(invoice_rollup(spark, folder))


PAYER_MIXED_RATE_SQL = f"""
WITH {_CLEAN}, {sql.classified_cte(null_safe=True)},
inv AS (SELECT fc_serie, fc_docn, gl_docn, first(nom_terce ORDER BY _file, _row) AS payer,
               bool_or(category = 'T5') AS mixed
        FROM classified GROUP BY fc_serie, fc_docn, gl_docn)
SELECT payer, count(*) AS invoices, count(*) FILTER (WHERE mixed) AS mixed_invoices,
       count(*) FILTER (WHERE mixed) / count(*) AS mixed_rate
FROM inv GROUP BY payer
"""


def monthly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per objection month of the first item and null-safe category: invoices, items, amount."""
    return analytics.monthly_category_trend(invoice_rollup(spark, folder))


MONTHLY_CATEGORY_TREND_SQL = f"""
WITH {_CLEAN}, {sql.classified_cte(null_safe=True)},
inv AS (SELECT category, date_trunc('month', first(gl_fecha ORDER BY _file, _row)) AS month,
               count(*) AS items, sum(CAST(vr_glosa AS DECIMAL(38,10))) AS amount
        FROM classified GROUP BY category, fc_serie, fc_docn, gl_docn)
SELECT CAST(month AS DATE) AS month, category, count(*) AS invoices, sum(items) AS items,
       CAST(round(sum(amount), 6) AS DOUBLE) AS amount
FROM inv GROUP BY month, category
"""


def filing_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer: days from objection to filing among filed items."""
    return analytics.filing_lag_stats(clean_rows(spark, folder))


FILING_LAG_STATS_SQL = f"""
WITH {_CLEAN},
lags AS (SELECT nom_terce AS payer, CAST(fecha_rep - gl_fecha AS INTEGER) AS lag FROM clean
         WHERE gl_fecha IS NOT NULL AND fecha_rep IS NOT NULL),
ranked AS (SELECT payer, lag, row_number() OVER (PARTITION BY payer ORDER BY lag) AS pos,
                  count(*) OVER (PARTITION BY payer) AS n FROM lags)
SELECT payer, count(*) AS filed_items, min(lag) AS min_lag, max(lag) AS max_lag,
       avg(lag) AS mean_lag, CAST(any_value(lag) FILTER (WHERE pos = ceil(n / 2.0)) AS INTEGER)
         AS median_lag
FROM ranked GROUP BY payer
"""


def response_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer: how quickly objections are answered, early and unanswered ones."""
    return analytics.response_lag_stats(clean_rows(spark, folder))


RESPONSE_LAG_STATS_SQL = f"""
WITH {_CLEAN},
d AS (SELECT nom_terce AS payer, fecha_gl, CAST(fecha_gl - gl_fecha AS INTEGER) AS days
      FROM clean WHERE gl_fecha IS NOT NULL)
SELECT payer, count(*) AS items, count(fecha_gl) AS answered,
       count(*) FILTER (WHERE fecha_gl IS NULL) AS unanswered,
       count(*) FILTER (WHERE fecha_gl IS NOT NULL AND days < 0) AS early,
       avg(days) AS mean_days, max(days) AS max_days
FROM d GROUP BY payer
"""


def unfiled_amount_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer: unfiled invoices and amounts with and without a collection account."""
    return analytics.unfiled_amount_by_payer(summaries(spark, folder))


UNFILED_AMOUNT_BY_PAYER_SQL = f"""{SUMMARIES_WITH}
SELECT nom_terce AS payer,
  count(*) FILTER (WHERE category = 'T2') AS t2_invoices,
  CAST(COALESCE(round(sum(CAST(vr_glosa AS DECIMAL(38,10))) FILTER (WHERE category = 'T2'), 6), 0)
       AS DOUBLE) AS t2_amount,
  count(*) FILTER (WHERE category = 'T3') AS t3_invoices,
  CAST(COALESCE(round(sum(CAST(vr_glosa AS DECIMAL(38,10))) FILTER (WHERE category = 'T3'), 6), 0)
       AS DOUBLE) AS t3_amount
FROM summaries WHERE category IN ('T2', 'T3') GROUP BY nom_terce
"""


def aging_unfiled_invoices(spark: SparkSession, folder: str,
                           as_of: str = "2025-06-30") -> DataFrame:
    """Unfiled invoices per category by age of the objection at a cut-off date."""
    return analytics.aging_unfiled_invoices(summaries(spark, folder), as_of)


AGING_UNFILED_INVOICES_SQL = f"""{SUMMARIES_WITH},
aged AS (SELECT category, vr_glosa, CAST(DATE '2025-06-30' - gl_fecha AS INTEGER) AS age
         FROM summaries WHERE category IN ('T2', 'T3'))
SELECT category,
  CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
       WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '>365' END AS bucket,
  count(*) AS invoices, {sql.exact_sum()} AS amount
FROM aged GROUP BY ALL
"""


def category_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: invoices, items, total and mean objected amount."""
    return analytics.category_amounts(summaries(spark, folder))


CATEGORY_AMOUNTS_SQL = f"""{SUMMARIES_WITH}, {sql.LABELS_CTE},
per AS (SELECT category, count(*) AS invoices, sum(total_items_factura) AS items,
               {sql.exact_sum()} AS amount FROM summaries GROUP BY category)
SELECT l.category, CAST(COALESCE(invoices, 0) AS BIGINT) AS invoices,
       CAST(COALESCE(items, 0) AS BIGINT) AS items, COALESCE(amount, 0.0) AS amount,
       amount / invoices AS mean_amount
FROM labels l LEFT JOIN per USING (category)
"""


def status_mix_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and status code: items and objected amount."""
    return analytics.status_mix_by_category(inv.classify_items(clean_rows(spark, folder)))


STATUS_MIX_BY_CATEGORY_SQL = f"""
WITH {_CLEAN}, {sql.classified_cte()}
SELECT category, estatus1, count(*) AS items, {sql.exact_sum()} AS amount
FROM classified GROUP BY category, estatus1
"""


def top_payers_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The ten payers with the largest objected amount, ties kept."""
    return analytics.top_payers_by_amount(clean_rows(spark, folder))


TOP_PAYERS_BY_AMOUNT_SQL = f"""
WITH {_CLEAN},
p AS (SELECT nom_terce AS payer, {sql.exact_sum()} AS amount, count(*) AS items FROM clean
      WHERE nom_terce IS NOT NULL GROUP BY nom_terce),
r AS (SELECT *, CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rank FROM p)
SELECT payer, amount, items, rank FROM r WHERE rank <= 10
"""


def top_invoices_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the twenty invoices with the largest amount, ties kept."""
    return analytics.top_invoices_by_amount(summaries(spark, folder))


TOP_INVOICES_BY_AMOUNT_SQL = f"""{SUMMARIES_WITH},
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY vr_glosa DESC) AS INTEGER)
             AS rank FROM summaries)
SELECT category, fc_serie, fc_docn, gl_docn, nom_terce, vr_glosa,
       total_items_factura AS items, rank
FROM r WHERE rank <= 20
"""


def account_invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection account: invoices, items, payers and amount it carries."""
    return analytics.account_invoice_counts(clean_rows(spark, folder))


ACCOUNT_INVOICE_COUNTS_SQL = f"""
WITH {_CLEAN}
SELECT gr_docn, count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS invoices, count(*) AS items,
       count(DISTINCT nom_terce) AS payers, {sql.exact_sum()} AS amount
FROM clean WHERE gr_docn <> 0 GROUP BY gr_docn
"""


def patient_invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient document number: invoices, items, payers and amount."""
    return analytics.patient_invoice_counts(clean_rows(spark, folder))


PATIENT_INVOICE_COUNTS_SQL = f"""
WITH {_CLEAN}
SELECT gl_docn, count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS invoices, count(*) AS items,
       count(DISTINCT nom_terce) AS payers, {sql.exact_sum()} AS amount
FROM clean WHERE gl_docn IS NOT NULL GROUP BY gl_docn
"""


def monthly_filing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per filing month and payer: filed items, invoices and amount."""
    return analytics.monthly_filing_activity(clean_rows(spark, folder))


MONTHLY_FILING_ACTIVITY_SQL = f"""
WITH {_CLEAN}
SELECT CAST(date_trunc('month', fecha_rep) AS DATE) AS month, nom_terce AS payer,
       count(*) AS items, count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS invoices,
       {sql.exact_sum()} AS amount
FROM clean WHERE fecha_rep IS NOT NULL GROUP BY ALL
"""


def mixed_invoice_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """For mixed invoices: each combination of item states, how often and how much."""
    return analytics.mixed_invoice_patterns(summaries(spark, folder))


MIXED_INVOICE_PATTERNS_SQL = f"""{SUMMARIES_WITH}
SELECT concat_ws('+', CASE WHEN con_cc_y_con_fr > 0 THEN 'T1' END,
                 CASE WHEN con_cc_y_sin_fr > 0 THEN 'T2' END,
                 CASE WHEN sin_cc_y_sin_fr > 0 THEN 'T3' END,
                 CASE WHEN sin_cc_y_con_fr > 0 THEN 'T4' END) AS pattern,
       count(*) AS invoices, sum(total_items_factura) AS items, {sql.exact_sum()} AS amount
FROM summaries WHERE category = 'T5' GROUP BY ALL
"""


def audit_sample_invoices(spark: SparkSession, folder: str, fraction: float = 0.01,
                          seed: int = 20240101) -> DataFrame:
    """A reproducible independent sample of invoice summaries for manual audit."""
    return analytics.audit_sample(summaries(spark, folder), fraction, seed)


def category_counts_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct invoices and items per category, for checking the estimate."""
    return audit.category_counts(clean_rows(spark, folder))


def approx_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct invoices per category, with exact item counts."""
    return sketches.approx_category_counts(inv.classify_items(clean_rows(spark, folder)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of invoice amounts per category."""
    return sketches.approx_amount_quantiles(summaries(spark, folder))


def approx_top_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Payers holding a large share of clean items, in one bounded-memory pass."""
    return sketches.approx_top_payers(clean_rows(spark, folder))



def linked_invoice_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices grouped by chains of shared collection accounts."""
    return linking.linked_invoice_groups(clean_rows(spark, folder))


def month_end_open_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer and month end, what is still unfiled, to follow the backlog."""
    return analytics.month_end_open_balance(clean_rows(spark, folder))


MONTH_END_OPEN_BALANCE_SQL = f"""
WITH {sql.CLEAN_CTE},
dated AS (SELECT *, CAST(vr_glosa AS DECIMAL(38,10)) AS v FROM clean
          WHERE gl_fecha IS NOT NULL AND (fecha_rep IS NULL OR fecha_rep >= gl_fecha)),
months AS (SELECT last_day(CAST(m AS DATE)) AS month_end
           FROM generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS s(m)),
counted AS (SELECT nom_terce AS payer, month_end,
    count(*) FILTER (WHERE gl_fecha <= month_end AND (fecha_rep IS NULL OR fecha_rep > month_end)) AS open_items,
    sum(v) FILTER (WHERE gl_fecha <= month_end AND (fecha_rep IS NULL OR fecha_rep > month_end)) AS open_sum,
    count(*) FILTER (WHERE last_day(gl_fecha) = month_end) AS opened_items,
    sum(v) FILTER (WHERE last_day(gl_fecha) = month_end) AS opened_sum,
    count(*) FILTER (WHERE last_day(fecha_rep) = month_end) AS filed_items,
    sum(v) FILTER (WHERE last_day(fecha_rep) = month_end) AS filed_sum
  FROM dated CROSS JOIN months GROUP BY 1, 2)
SELECT payer, month_end, open_items, CAST(round(coalesce(open_sum, 0), 6) AS DOUBLE) AS open_amount,
       opened_items, CAST(round(coalesce(opened_sum, 0), 6) AS DOUBLE) AS opened_amount,
       filed_items, CAST(round(coalesce(filed_sum, 0), 6) AS DOUBLE) AS filed_amount
FROM counted WHERE open_items > 0 OR opened_items > 0 OR filed_items > 0"""


def filing_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer, how the share of unfiled items falls with the days since the objection."""
    return analytics.filing_time_curve(clean_rows(spark, folder))


FILING_TIME_CURVE_SQL = f"""
WITH {sql.CLEAN_CTE},
timed AS (SELECT nom_terce AS payer, coalesce(fecha_rep <= DATE '2025-06-30', false) AS is_filed,
                 greatest(CASE WHEN fecha_rep <= DATE '2025-06-30' THEN fecha_rep ELSE DATE '2025-06-30' END - gl_fecha, 0) AS days
          FROM clean WHERE gl_fecha <= DATE '2025-06-30'),
steps AS (SELECT payer, days, count(*) AS filed FROM timed WHERE is_filed GROUP BY ALL),
risk AS (SELECT s.payer, s.days, s.filed, count(*) AS at_risk
         FROM steps s JOIN timed t ON s.payer IS NOT DISTINCT FROM t.payer AND t.days >= s.days GROUP BY ALL)
SELECT payer, days, at_risk, filed,
       product(1 - filed / at_risk) OVER (PARTITION BY payer ORDER BY days) AS unfiled_share
FROM risk"""

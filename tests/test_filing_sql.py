"""Spark jobs of the filing report against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from glosaflow.plans import filing

CASES = [
    (filing.clean_items, filing.CLEAN_ITEMS_SQL),
    (filing.cleaning_rejects, filing.CLEANING_REJECTS_SQL),
    (filing.classify_invoices, filing.CLASSIFY_INVOICES_SQL),
    (filing.classify_invoices_null_safe, filing.CLASSIFY_INVOICES_NULL_SAFE_SQL),
    (filing.category_counts, filing.CATEGORY_COUNTS_SQL),
    (filing.category_counts_null_safe, filing.CATEGORY_COUNTS_NULL_SAFE_SQL),
    (filing.reconcile_counts, filing.RECONCILE_COUNTS_SQL),
    (filing.invoice_summaries, filing.INVOICE_SUMMARIES_SQL),
    (filing.summary_detail, filing.SUMMARY_DETAIL_SQL),
    (filing.report_order, filing.REPORT_ORDER_SQL),
    (filing.filing_report, filing.FILING_REPORT_SQL),
    (filing.filing_report_null_safe, filing.FILING_REPORT_NULL_SAFE_SQL),
    (filing.pure_invoice_keys, filing.PURE_INVOICE_KEYS_SQL),
    (filing.mixed_invoice_items, filing.MIXED_INVOICE_ITEMS_SQL),
    (filing.invoice_totals, filing.INVOICE_TOTALS_SQL),
    (filing.invoice_first_values, filing.INVOICE_FIRST_VALUES_SQL),
    (filing.payer_monthly_trend_of_double_counts, filing.PAYER_MONTHLY_TREND_OF_DOUBLE_COUNTS_SQL),
    (filing.filing_delay_by_category_transition, filing.FILING_DELAY_BY_CATEGORY_TRANSITION_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, reference):
    con = duck(scale)
    assert_same_rows(spark_rows(job(spark, data_dir(scale))), duck_rows(con, reference))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_payer_reconciliation_matches_reference_sql(spark, scale):
    con = duck(scale)
    assert_same_rows(spark_rows(filing.payer_reconciliation(spark, data_dir(scale))),
                     duck_rows(con, filing.PAYER_RECONCILIATION_SQL))

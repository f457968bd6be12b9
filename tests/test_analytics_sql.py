"""Analytics jobs against their DuckDB reference SQL, and bounds of the estimates."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from glosaflow.plans import analytics

CASES = [
    (analytics.payer_category_summary, analytics.PAYER_CATEGORY_SUMMARY_SQL),
    (analytics.payer_mixed_rate, analytics.PAYER_MIXED_RATE_SQL),
    (analytics.monthly_category_trend, analytics.MONTHLY_CATEGORY_TREND_SQL),
    (analytics.filing_lag_stats, analytics.FILING_LAG_STATS_SQL),
    (analytics.response_lag_stats, analytics.RESPONSE_LAG_STATS_SQL),
    (analytics.unfiled_amount_by_payer, analytics.UNFILED_AMOUNT_BY_PAYER_SQL),
    (analytics.aging_unfiled_invoices, analytics.AGING_UNFILED_INVOICES_SQL),
    (analytics.category_amounts, analytics.CATEGORY_AMOUNTS_SQL),
    (analytics.status_mix_by_category, analytics.STATUS_MIX_BY_CATEGORY_SQL),
    (analytics.top_payers_by_amount, analytics.TOP_PAYERS_BY_AMOUNT_SQL),
    (analytics.top_invoices_by_amount, analytics.TOP_INVOICES_BY_AMOUNT_SQL),
    (analytics.account_invoice_counts, analytics.ACCOUNT_INVOICE_COUNTS_SQL),
    (analytics.patient_invoice_counts, analytics.PATIENT_INVOICE_COUNTS_SQL),
    (analytics.monthly_filing_activity, analytics.MONTHLY_FILING_ACTIVITY_SQL),
    (analytics.mixed_invoice_patterns, analytics.MIXED_INVOICE_PATTERNS_SQL),
    (analytics.month_end_open_balance, analytics.MONTH_END_OPEN_BALANCE_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, reference):
    con = duck(scale)
    assert_same_rows(spark_rows(job(spark, data_dir(scale))), duck_rows(con, reference))


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_approx_category_counts_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = {r["category"]: r for r in
             spark_rows_dicts(analytics.category_counts_exact(spark, folder))}
    for r in analytics.approx_category_counts(spark, folder).collect():
        e = exact[r["category"]]
        assert r["items"] == e["items"] and r["label"] == e["label"]
        if e["invoices"] == 0:
            assert r["invoices"] == 0
        elif e["invoices"] < 100:
            assert abs(r["invoices"] - e["invoices"]) <= 2
        else:
            assert abs(r["invoices"] - e["invoices"]) <= 0.02 * e["invoices"]


def spark_rows_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_approx_amount_quantiles_within_rank_error(spark, scale):
    con = duck(scale)
    amounts = {}
    for cat, v in con.execute(f"{analytics.SUMMARIES_WITH} SELECT category, vr_glosa "
                              "FROM summaries").fetchall():
        amounts.setdefault(cat, []).append(v)
    for r in analytics.approx_amount_quantiles(spark, data_dir(scale)).collect():
        values = sorted(amounts[r["category"]])
        n = len(values)
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            assert got in values
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_approx_top_payers_bounds(spark, scale):
    con = duck(scale)
    from glosaflow.plans import sql
    counts = dict(con.execute(f"WITH {sql.CLEAN_CTE} SELECT nom_terce, count(*) FROM clean "
                              "WHERE nom_terce IS NOT NULL GROUP BY nom_terce").fetchall())
    n = sum(counts.values())
    got = {r["payer"]: r["est_items"] for r in
           analytics.approx_top_payers(spark, data_dir(scale)).collect()}
    for payer, c in counts.items():
        if c >= 0.02 * n:
            assert payer in got
        if c < 0.01 * n:
            assert payer not in got
    for payer, est in got.items():
        assert abs(est - counts[payer]) <= 0.005 * n


def test_audit_sample_is_reproducible_and_sized(spark):
    folder = data_dir("sf0.01")
    a = analytics.audit_sample_invoices(spark, folder, 0.1, 7)
    b = analytics.audit_sample_invoices(spark, folder, 0.1, 7)
    rows_a, rows_b = spark_rows(a), spark_rows(b.repartition(3))
    assert rows_a == rows_b
    n = analytics.summaries(spark, folder).count()
    assert abs(len(rows_a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    other = spark_rows(analytics.audit_sample_invoices(spark, folder, 0.1, 8))
    assert other != rows_a


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_filing_time_curve_matches_reference_sql(spark, scale):
    """Products of many factors may differ in their last bits, so shares are compared with a tolerance."""
    got = {r[:2]: r[2:] for r in map(tuple, analytics.filing_time_curve(spark, data_dir(scale)).collect())}
    want = {r[:2]: r[2:] for r in duck(scale).execute(analytics.FILING_TIME_CURVE_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)

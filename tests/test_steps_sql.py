"""Building-block jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from glosaflow.plans import steps

CASES = [(getattr(steps, name), getattr(steps, name.upper() + "_SQL")) for name in (
    "status_filter", "item_flags", "item_state", "row_type_tag", "report_projection",
    "export_rename", "parse_doc_number", "parse_amount", "parse_account", "null_date_sentinel",
    "parse_filing_text", "parse_filing_serial", "filing_date_dispatch", "truncate_dates",
    "invoice_label", "zero_to_null", "export_date_coerce", "mixed_anti_join",
    "union_pure_keys", "distinct_keys", "count_invoices", "invoice_item_count",
    "invoice_state_counts", "invoice_amount_sum", "group_all_flag", "pure_group_filter",
    "report_sort", "align_schemas", "union_summary_detail")]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_reference_sql(spark, scale, job, reference):
    con = duck(scale)
    assert_same_rows(spark_rows(job(spark, data_dir(scale))), duck_rows(con, reference))


def test_report_sink_round_trip(spark):
    folder = data_dir("odd")
    written = steps.report_sink(spark, folder)
    assert written.count() == steps.export_rename(spark, folder).count()


def test_filing_date_dispatch_refuses_other_types(spark):
    from glosaflow.operators import cleaning
    df = spark.createDataFrame([(True,)], "fecha_rep boolean")
    with pytest.raises(TypeError):
        cleaning.filing_date_dispatch(df)

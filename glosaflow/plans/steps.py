"""Each building block of the filing job run on its own over the whole delivered tables.

These jobs expose the single steps of the report — status filter, parsers,
flags, per-invoice counts, the purity test, the anti join, schema alignment,
sorting and the sink — so each can be inspected and tested in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosaflow.functions import parsing
from glosaflow.operators import cleaning, report
from glosaflow.operators import invoices as inv
from glosaflow.plans import sql
from glosaflow.plans.filing import (
    REPORT_ORDER_SQL,
    SUMMARY_DETAIL_SQL,
    clean_rows,
    filing_report_sql,
    report_order,
    summary_detail_sql,
)
from glosaflow.plans.workbooks import workbook_ingest
from glosaflow.plans import writer
from glosaflow.folders import run_folder
from glosaflow.sources import tables
from glosaflow.spec import DETAIL_ROW, GENERATED_COLUMNS, KEY, REPORT_COLUMNS, STATES, SUMMARY_ROW

_C = sql.CLEAN_CTE


def _state_predicates() -> dict:
    return {s: F.col("item_state") == s for s in STATES}


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_text_rows(spark, folder)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return inv.with_item_state(clean_rows(spark, folder))


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the Hoja1 sheet of every readable delivered workbook, with file and row."""
    return workbook_ingest(spark, folder)


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The filing report written per category and read back from its outputs."""
    out = run_folder(spark, "report_sink")
    return spark.read.parquet(writer.run_filing_report(clean_rows(spark, folder), out)["folder"])


def status_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose status is exactly one of the valid codes."""
    return cleaning.status_filter(_raw(spark, folder))


STATUS_FILTER_SQL = f"SELECT * FROM glosa_rows WHERE {sql.VALID}"


def item_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean item: whether it has a collection account and a filing date."""
    return inv.item_flags(clean_rows(spark, folder)).select(
        "_file", "_row", *KEY, "has_account", "has_filing_date")


ITEM_FLAGS_SQL = f"""WITH {_C}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, gr_docn <> 0 AS has_account,
       fecha_rep IS NOT NULL AS has_filing_date FROM clean"""


def item_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean item: its account-and-filing state T1 to T4."""
    return _staged(spark, folder).select("_file", "_row", *KEY, "item_state")


ITEM_STATE_SQL = f"""WITH {_C}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, {sql.STATE} AS item_state FROM clean"""


def row_type_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Clean items tagged as detail rows of the report."""
    return report.row_type_tag(clean_rows(spark, folder), DETAIL_ROW).select(
        "_file", "_row", *KEY, "tipo_de_fila")


ROW_TYPE_TAG_SQL = f"""WITH {_C}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, '{DETAIL_ROW}' AS tipo_de_fila FROM clean"""


def report_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and detail rows with their category, projected to the report columns."""
    rows = report.summary_detail(clean_rows(spark, folder))
    return rows.select("category", *report.report_projection(rows).columns)


REPORT_PROJECTION_SQL = f"""{summary_detail_sql()}
SELECT category, fc_serie, fc_docn, Factura, gl_docn, nom_terce, gl_fecha, fecha_gl, fecha_rep,
       gr_docn, estatus1, vr_glosa, tipo_de_fila, total_items_factura, con_cc_y_con_fr,
       con_cc_y_sin_fr, sin_cc_y_sin_fr, sin_cc_y_con_fr FROM sd"""


def export_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The filing report under its display column names."""
    return report.export_rename(report.filing_report(clean_rows(spark, folder)))


EXPORT_RENAME_SQL = filing_report_sql()


def parse_doc_number(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's invoice and patient number text with its parsed value."""
    return _raw(spark, folder).select(
        "_file", "_row", "fc_docn", parsing.parse_doc_number("fc_docn").alias("fc_docn_value"),
        "gl_docn", parsing.parse_doc_number("gl_docn").alias("gl_docn_value"))


def _docn(col: str) -> str:
    t = f"replace({col}, '.', '')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


PARSE_DOC_NUMBER_SQL = f"""SELECT _file, _row, fc_docn, {_docn('fc_docn')} AS fc_docn_value,
       gl_docn, {_docn('gl_docn')} AS gl_docn_value FROM glosa_rows"""


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's amount text with its parsed value (0.0 when unparsable)."""
    return _raw(spark, folder).select("_file", "_row", "vr_glosa",
                                      parsing.parse_amount("vr_glosa").alias("value"))


PARSE_AMOUNT_SQL = f"""SELECT _file, _row, vr_glosa, COALESCE({sql.AMOUNT_VALUE}, 0.0) AS value
FROM glosa_rows"""


def parse_account(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's account text with its parsed value (0 when absent or unparsable)."""
    return _raw(spark, folder).select("_file", "_row", "gr_docn",
                                      parsing.parse_account("gr_docn").alias("value"))


PARSE_ACCOUNT_SQL = f"""SELECT _file, _row, gr_docn, COALESCE({_docn('gr_docn')}, 0) AS value
FROM glosa_rows"""


def null_date_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw filing-date text, null where it holds the blank-date placeholder."""
    return _raw(spark, folder).select(
        "_file", "_row", "fecha_rep",
        F.when(~parsing.blank_date_text("fecha_rep"), F.col("fecha_rep")).alias("value"))


NULL_DATE_SENTINEL_SQL = """SELECT _file, _row, fecha_rep,
  CASE WHEN NOT COALESCE(contains(fecha_rep, '  -   -'), FALSE) THEN fecha_rep END AS value
FROM glosa_rows"""


def parse_filing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw filing-date text with the date it denotes, null when malformed."""
    return _raw(spark, folder).select("_file", "_row", "fecha_rep",
                                      parsing.parse_filing_text("fecha_rep").alias("value"))


PARSE_FILING_TEXT_SQL = f"SELECT _file, _row, fecha_rep, {sql.FILING_PARSED} AS value FROM glosa_rows"


def parse_filing_serial(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric-sheet filing serial with the date it denotes."""
    return tables.read_typed_rows(spark, folder).select(
        "_file", "_row", "fecha_rep", parsing.serial_to_date("fecha_rep").alias("value"))


PARSE_FILING_SERIAL_SQL = """SELECT _file, _row, fecha_rep,
  CASE WHEN isnan(fecha_rep) THEN NULL
       ELSE CAST(DATE '1899-12-30' + CAST(floor(fecha_rep) AS INTEGER) AS DATE) END AS value
FROM glosa_rows_typed"""


def filing_date_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Filing dates of both row tables, each parsed by the rule for its column type."""
    text = cleaning.filing_date_dispatch(_raw(spark, folder))
    typed_rows = cleaning.filing_date_dispatch(tables.read_typed_rows(spark, folder))
    return (text.select(F.lit("rows").alias("source"), "_file", "_row", "fecha_rep")
            .unionByName(typed_rows.select(F.lit("typed").alias("source"), "_file", "_row",
                                           "fecha_rep")))


FILING_DATE_DISPATCH_SQL = f"""
SELECT 'rows' AS source, _file, _row, {sql.FILING_DATE} AS fecha_rep FROM glosa_rows
UNION ALL
SELECT 'typed', _file, _row, CASE WHEN isnan(fecha_rep) THEN NULL
       ELSE CAST(DATE '1899-12-30' + CAST(floor(fecha_rep) AS INTEGER) AS DATE) END
FROM glosa_rows_typed"""


def truncate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's objection and response timestamps as dates."""
    return cleaning.truncate_dates(_raw(spark, folder), ("gl_fecha", "fecha_gl")).select(
        "_file", "_row", "gl_fecha", "fecha_gl")


TRUNCATE_DATES_SQL = """SELECT _file, _row, CAST(gl_fecha AS DATE) AS gl_fecha,
       CAST(fecha_gl AS DATE) AS fecha_gl FROM glosa_rows"""


def invoice_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean item: series, number and the label joining them."""
    return clean_rows(spark, folder).select("_file", "_row", "fc_serie", "fc_docn", "Factura")


INVOICE_LABEL_SQL = f"WITH {_C} SELECT _file, _row, fc_serie, fc_docn, Factura FROM clean"


def zero_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean item: the account and how the report shows it (0 as empty)."""
    return clean_rows(spark, folder).select(
        "_file", "_row", "gr_docn", report.zero_to_null("gr_docn").alias("cuenta_de_cobro"))


ZERO_TO_NULL_SQL = f"""WITH {_C}
SELECT _file, _row, gr_docn, nullif(gr_docn, 0) AS cuenta_de_cobro FROM clean"""


def export_date_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """The filing report with its three date columns coerced to dates."""
    return report.export_date_coerce(report.filing_report(clean_rows(spark, folder)))


EXPORT_DATE_COERCE_SQL = filing_report_sql()


def display_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The filing report as display text, per sheet."""
    return report.export_text(report.filing_report(clean_rows(spark, folder)))


def _pure_states(staged: DataFrame) -> DataFrame:
    """The key and ``state`` of every invoice whose items all share one state."""
    return (staged.groupBy(*KEY).agg(F.min("item_state").alias("state"), F.max("item_state").alias("_last"))
            .where("state = _last").drop("_last"))


def mixed_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Clean items whose key matches no pure invoice key; a null part matches nothing."""
    staged = _staged(spark, folder)
    return inv.mixed_anti_join(staged, _pure_states(staged)).select("_file", "_row", *KEY, "item_state")


_LONG_WAY = f"WITH {_C}, {sql.classified_cte()}"

MIXED_ANTI_JOIN_SQL = f"""{_LONG_WAY}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, item_state FROM classified WHERE category = 'T5'"""


def union_pure_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of the items of the four pure sets, appended (one row per item)."""
    staged = _staged(spark, folder)
    return inv.join_on_key(staged, _pure_states(staged), "left_semi").select(*KEY)


UNION_PURE_KEYS_SQL = f"{_LONG_WAY} SELECT fc_serie, fc_docn, gl_docn FROM classified_pure"


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct keys of the pure invoices."""
    return _pure_states(_staged(spark, folder)).select(*KEY)


DISTINCT_KEYS_SQL = f"{_LONG_WAY} SELECT * FROM classified_keys"


def count_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct invoice keys among clean items, null parts counted."""
    return clean_rows(spark, folder).agg(inv.count_invoices().alias("invoices"))


COUNT_INVOICES_SQL = f"""WITH {_C}
SELECT count(DISTINCT (fc_serie, fc_docn, gl_docn)) AS invoices FROM clean"""


def invoice_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Items per invoice."""
    return clean_rows(spark, folder).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_items_factura"))


INVOICE_ITEM_COUNT_SQL = f"""WITH {_C}
SELECT fc_serie, fc_docn, gl_docn, count(*) AS total_items_factura FROM clean GROUP BY ALL"""


def invoice_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per invoice in each of the four states."""
    state = F.col("item_state")
    return _staged(spark, folder).groupBy(*KEY).agg(
        F.count_if(state == "T1").alias("con_cc_y_con_fr"),
        F.count_if(state == "T2").alias("con_cc_y_sin_fr"),
        F.count_if(state == "T3").alias("sin_cc_y_sin_fr"),
        F.count_if(state == "T4").alias("sin_cc_y_con_fr"))


INVOICE_STATE_COUNTS_SQL = f"""WITH {_C}, s AS (SELECT *, {sql.STATE} AS item_state FROM clean)
SELECT fc_serie, fc_docn, gl_docn,
  count(*) FILTER (WHERE item_state = 'T1') AS con_cc_y_con_fr,
  count(*) FILTER (WHERE item_state = 'T2') AS con_cc_y_sin_fr,
  count(*) FILTER (WHERE item_state = 'T3') AS sin_cc_y_sin_fr,
  count(*) FILTER (WHERE item_state = 'T4') AS sin_cc_y_con_fr
FROM s GROUP BY fc_serie, fc_docn, gl_docn"""


def invoice_amount_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total objected amount per invoice."""
    return clean_rows(spark, folder).groupBy(*KEY).agg(inv.exact_sum("vr_glosa").alias("vr_glosa"))


INVOICE_AMOUNT_SUM_SQL = f"""WITH {_C}
SELECT fc_serie, fc_docn, gl_docn, {sql.exact_sum()} AS vr_glosa FROM clean GROUP BY ALL"""


def group_all_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean item: whether all items of its invoice are in each of the four states."""
    staged = _staged(spark, folder)
    flags = staged.groupBy(*KEY).agg(
        *[F.bool_and(p).alias(f"all_{s.lower()}") for s, p in _state_predicates().items()])
    return inv.join_on_key(staged, flags).select(
        "_file", "_row", *KEY, *[f"all_{s.lower()}" for s in STATES])


GROUP_ALL_FLAG_SQL = f"""{_LONG_WAY}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, pT1 AS all_t1, pT2 AS all_t2, pT3 AS all_t3,
       pT4 AS all_t4 FROM classified_purity"""


def pure_group_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The items of invoices all of whose items share one state, with that state."""
    staged = _staged(spark, folder)
    return inv.join_on_key(staged, _pure_states(staged)).select("_file", "_row", *KEY, "state")


PURE_GROUP_FILTER_SQL = f"""{_LONG_WAY}
SELECT _file, _row, fc_serie, fc_docn, gl_docn, category AS state FROM classified_pure"""


def report_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows in report order, with their position per category."""
    return report_order(spark, folder)


REPORT_SORT_SQL = REPORT_ORDER_SQL


def align_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and detail rows aligned to the report columns, tagged by side."""
    summaries, classified = report.summary_and_details(clean_rows(spark, folder))
    columns = tuple([clean for clean, _, _ in REPORT_COLUMNS] + [name for name, _ in GENERATED_COLUMNS])
    summary_side = summaries.withColumn("tipo_de_fila", F.lit(SUMMARY_ROW))
    detail_side = report.row_type_tag(classified, DETAIL_ROW)
    a, b = report.align_schemas(summary_side.select("category", *summary_side.columns[1:]),
                                detail_side, ("category",) + columns)
    return a.unionByName(b)


ALIGN_SCHEMAS_SQL = REPORT_PROJECTION_SQL


def union_summary_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows and detail rows of every category in one frame."""
    return report.summary_detail(clean_rows(spark, folder))


UNION_SUMMARY_DETAIL_SQL = SUMMARY_DETAIL_SQL

"""The two-level filing report: per category, each invoice's summary above its items.

Summary and detail rows come from the same invoice rollup (see
:mod:`glosaflow.operators.invoices`), are unioned by name, and get a
gap-free position per category from a range sort, never from a window over
a whole category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.operators import invoices as inv
from glosaflow.operators.ordering import materialize, positions_within
from glosaflow.spec import (
    CATEGORIES,
    CATEGORY_SHEETS,
    DETAIL_ROW,
    GENERATED_COLUMNS,
    KEY,
    ORDER,
    REPORT_COLUMNS,
    SUMMARY_ROW,
)

SUMMARY_DETAIL_COLUMNS = (
    "category", "fc_serie", "fc_docn", "Factura", "gl_docn", "nom_terce",
    "gl_fecha", "fecha_gl", "fecha_rep", "gr_docn", "estatus1", "vr_glosa",
    "tipo_de_fila", "total_items_factura", "con_cc_y_con_fr", "con_cc_y_sin_fr",
    "sin_cc_y_sin_fr", "sin_cc_y_con_fr", "_file", "_row",
)

COUNT_COLUMNS = tuple(name for name, _ in GENERATED_COLUMNS[1:])


def _summary_rows(summaries: DataFrame, order_types: dict) -> DataFrame:
    return summaries.select(
        "category", *KEY, *inv.FIRST_VALUE_COLUMNS, "vr_glosa",
        F.lit(None).cast("long").alias("gr_docn"),
        F.lit(None).cast("string").alias("estatus1"),
        F.lit(SUMMARY_ROW).alias("tipo_de_fila"),
        *COUNT_COLUMNS,
        *[F.lit(None).cast(t).alias(c) for c, t in order_types.items()])


def _detail_rows(classified: DataFrame, order: tuple[str, ...]) -> DataFrame:
    return classified.select(
        "category", *KEY, *inv.FIRST_VALUE_COLUMNS, "vr_glosa", "gr_docn", "estatus1",
        F.lit(DETAIL_ROW).alias("tipo_de_fila"),
        *[F.lit(None).cast("long").alias(c) for c in COUNT_COLUMNS],
        *order)


def summary_and_details(items: DataFrame, null_safe: bool = False,
                        order: tuple[str, ...] = ORDER) -> tuple[DataFrame, DataFrame]:
    """Summary rows and classified detail items from one shared invoice rollup.

    ``order`` names the columns giving source order, first to last. The
    rollup (one row per invoice) is materialized once: the summaries need all
    of its columns and the join only its categories, so the optimizer would
    otherwise prune them into two different aggregations of the items.
    """
    staged = inv.with_item_state(items)
    rollup = materialize(inv.invoice_rollup(staged, order))
    cats = rollup.select(*KEY, inv.categories(null_safe).alias("_categories"))
    classified = (inv.join_on_key(staged, cats)
                  .withColumn("category", F.explode("_categories"))
                  .drop("_categories"))
    return inv.invoice_summaries(rollup, null_safe), classified


def summary_detail(items: DataFrame, null_safe: bool = False,
                   order: tuple[str, ...] = ORDER) -> DataFrame:
    """Summary and detail rows of every category, unordered.

    Summaries carry the key, first-item values, the exact amount and the five
    counts, with null account, status and source order; details carry the
    item's clean values and null counts. Source-order columns beyond
    ``_file`` and ``_row`` follow the standard columns.
    """
    summaries, classified = summary_and_details(items, null_safe, order)
    order_types = {c: items.schema[c].dataType for c in order}
    extra = [c for c in order if c not in SUMMARY_DETAIL_COLUMNS]
    return (_summary_rows(summaries, order_types)
            .unionByName(_detail_rows(classified, order))
            .select(*SUMMARY_DETAIL_COLUMNS, *extra))


def report_sort_order(order: tuple[str, ...] = ORDER) -> list:
    """Key ascending with nulls first, summary above details, details by source order."""
    return [F.col("fc_serie").asc_nulls_first(), F.col("fc_docn").asc_nulls_first(),
            F.col("gl_docn").asc_nulls_first(),
            (F.col("tipo_de_fila") != F.lit(SUMMARY_ROW)).asc()] \
        + [F.col(c).asc_nulls_first() for c in order]


def with_report_positions(rows: DataFrame, partitions: int | None = None,
                          order: tuple[str, ...] = ORDER) -> DataFrame:
    """Add ``position``: 1, 2, 3 ... within each category in report order."""
    return positions_within(rows, "category", report_sort_order(order), partitions=partitions)


def row_type_tag(df: DataFrame, label: str, name: str = "tipo_de_fila") -> DataFrame:
    """Tag every row with a row-type label."""
    return df.withColumn(name, F.lit(label))


def align_schemas(a: DataFrame, b: DataFrame,
                  columns: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Both frames projected to ``columns`` in order, missing columns added as nulls.

    A missing column takes the other frame's type, or string when neither has it.
    """
    def typed(df: DataFrame, other: DataFrame) -> DataFrame:
        cols = []
        for c in columns:
            if c in df.columns:
                cols.append(F.col(c))
            else:
                kind = other.schema[c].dataType if c in other.columns else "string"
                cols.append(F.lit(None).cast(kind).alias(c))
        return df.select(*cols)
    return typed(a, b), typed(b, a)


def union_summary_detail(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Summary rows followed by detail rows, matched by column name."""
    return summary.unionByName(detail, allowMissingColumns=True)


def report_projection(rows: DataFrame) -> DataFrame:
    """The report's business and generated columns, in report order."""
    return rows.select(*[clean for clean, _, _ in REPORT_COLUMNS],
                       *[name for name, _ in GENERATED_COLUMNS])


def report_sort(rows: DataFrame, order: tuple[str, ...] = ORDER) -> DataFrame:
    """Rows sorted per category by key (nulls first), summary above details, source order."""
    return rows.orderBy(F.col("category"), *report_sort_order(order))


def zero_to_null(c: Column | str) -> Column:
    """An account of 0 shown as empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(0).cast("long"))


def export_date_coerce(df: DataFrame, columns: tuple[str, ...] = (
        "fecha_objecion", "fecha_contestacion", "fecha_radicado")) -> DataFrame:
    """Whichever of ``columns`` are present, coerced to dates; failures become null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("date") for c in present})


OUTPUT_COLUMNS = ("category", "position") + tuple(out for _, out, _ in REPORT_COLUMNS) \
    + tuple(name for name, _ in GENERATED_COLUMNS)


def to_report_columns(positioned: DataFrame) -> DataFrame:
    """Report rows under their output names; an account of 0 becomes null."""
    rename = {clean: out for clean, out, _ in REPORT_COLUMNS}
    cols = [F.col("category"), F.col("position")]
    for clean, out in rename.items():
        value = zero_to_null(clean) if clean == "gr_docn" else F.col(clean)
        cols.append(value.alias(out))
    cols += [F.col(name) for name, _ in GENERATED_COLUMNS]
    return positioned.select(*cols)


def filing_report(items: DataFrame, null_safe: bool = False, partitions: int | None = None,
                  order: tuple[str, ...] = ORDER) -> DataFrame:
    """Clean items to the positioned filing report under output column names."""
    rows = summary_detail(items, null_safe, order)
    return to_report_columns(with_report_positions(rows, partitions, order))


def export_rename(report: DataFrame) -> DataFrame:
    """Report output columns under their display names, as written."""
    names = display_names()
    return report.select(*[F.col(c).alias(names.get(c, c)) for c in report.columns])


def display_names() -> dict[str, str]:
    """Output column name to the display name written in report headers."""
    names = {out: display for _, out, display in REPORT_COLUMNS}
    names.update(GENERATED_COLUMNS)
    return names


def _amount_text(c):
    whole = F.round(c, 0)
    text = F.concat(F.lit("$ "), F.format_number(F.abs(whole), 0))
    return F.when(whole < 0, F.concat(F.lit("-"), text)).otherwise(text)


def export_text(report: DataFrame) -> DataFrame:
    """Every report value as display text, with ``sheet`` in place of ``category``.

    Dates read dd/MM/yy; the amount is '$ ' and whole units with ',' between
    thousands, rounded half away from zero and a leading minus; ids, account
    and counts are plain integers; nulls are empty text.
    """
    sheet = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.lit(CATEGORY_SHEETS[c]))])
    dates = {"fecha_objecion", "fecha_contestacion", "fecha_radicado"}
    cols = [sheet[F.col("category")].alias("sheet"), F.col("position")]
    for name in OUTPUT_COLUMNS[2:]:
        c = F.col(name)
        if name in dates:
            text = F.date_format(c, "dd/MM/yy")
        elif name == "valor_glosa":
            text = _amount_text(c)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(name))
    return report.select(*cols)

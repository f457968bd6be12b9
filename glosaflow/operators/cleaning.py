"""Cleaning: raw export rows to the typed clean item table, and its by-products.

Cleaning is row-local. Every function here is a chain of projections and
one filter, so it runs in a single stage next to the scan, with the status
filter and the column projection pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glosaflow.functions import parsing, typed
from glosaflow.spec import (
    CLEAN_COLUMNS,
    RAW_TEXT_SCHEMA,
    RAW_TYPED_SCHEMA,
    SERIAL_EPOCH,
    VALID_STATUSES,
    check_schema,
)

# Dates may arrive as timestamps with or without zone, or as dates.
_DATE_LIKE = (T.TimestampNTZType(), T.TimestampType(), T.DateType())


def valid_status(c: Column | str = "estatus1") -> Column:
    """True when the status is exactly one of the valid codes; null is invalid."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(*VALID_STATUSES), F.lit(False))


def keep_valid(c: Column | str = "estatus1") -> Column:
    """Filter condition for valid statuses; a null status fails it.

    A bare ``IN`` list, so that Spark pushes it into the Parquet reader.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(*VALID_STATUSES)


def _as_date(c: str) -> Column:
    return F.col(c).cast("date")


def status_filter(df: DataFrame, column: str = "estatus1",
                  values: tuple[str, ...] = VALID_STATUSES) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values``; nulls drop.

    The filter reaches the Parquet scan as a pushed-down ``In`` predicate.
    """
    return df.where(F.col(column).isin(*values))


def filing_date_dispatch(df: DataFrame, column: str = "fecha_rep",
                         epoch: str = SERIAL_EPOCH) -> DataFrame:
    """Turn a filing-date column into dates by the rule for its type.

    The rule is chosen once per column while the plan is built, from the
    column's type: text goes through the blank-placeholder test and the
    'year-month-day hour:minute:second' parser; numbers are serial days from
    ``epoch``; dates and timestamps keep their date. Other types are refused.
    """
    kind = df.schema[column].dataType
    if isinstance(kind, T.StringType):
        value = parsing.parse_filing_date(column)
    elif isinstance(kind, T.NumericType):
        value = parsing.serial_to_date(F.col(column).cast("double"), epoch)
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        value = F.col(column).cast("date")
    else:
        raise TypeError(f"{column} is {kind.simpleString()}; expected text, a number or a date")
    return df.withColumn(column, value)


def truncate_dates(df: DataFrame, columns: tuple[str, ...] = ("gl_fecha", "fecha_gl",
                                                              "fecha_rep")) -> DataFrame:
    """Drop the time of day from the named date-time columns."""
    return df.withColumns({c: F.col(c).cast("date") for c in columns})


def clean_text_rows(raw: DataFrame) -> DataFrame:
    """Clean rows of text-typed sheets into the clean item table.

    Keeps the rows with a valid status, parses ids, amounts, accounts and the
    filing date by the lenient rules of :mod:`glosaflow.functions.parsing`,
    drops the time of the two timestamps and builds the ``Factura`` label.
    Extra input columns are dropped. Fails at once on a wrong input schema.
    """
    check_schema(raw, RAW_TEXT_SCHEMA, "text-typed objection rows",
                 accept={"gl_fecha": _DATE_LIKE, "fecha_gl": _DATE_LIKE})
    fc_docn = parsing.parse_doc_number("fc_docn")
    return (raw.where(keep_valid())
            .select(
                "_file", "_row",
                _as_date("gl_fecha").alias("gl_fecha"),
                "fc_serie",
                fc_docn.alias("fc_docn"),
                parsing.parse_doc_number("gl_docn").alias("gl_docn"),
                "nom_terce",
                parsing.parse_amount("vr_glosa").alias("vr_glosa"),
                "estatus1",
                _as_date("fecha_gl").alias("fecha_gl"),
                parsing.parse_account("gr_docn").alias("gr_docn"),
                parsing.parse_filing_date("fecha_rep").alias("fecha_rep"),
                parsing.invoice_label("fc_serie", fc_docn).alias("Factura")))


def clean_typed_rows(raw: DataFrame, epoch: str = SERIAL_EPOCH) -> DataFrame:
    """Clean rows of numeric-typed sheets into the same clean item table.

    Ids and accounts are doubles, amounts are doubles and the filing date is
    a spreadsheet serial day counted from ``epoch``.
    """
    check_schema(raw, RAW_TYPED_SCHEMA, "numeric-typed objection rows",
                 accept={"gl_fecha": _DATE_LIKE, "fecha_gl": _DATE_LIKE})
    fc_docn = typed.typed_doc_number("fc_docn")
    return (raw.where(keep_valid())
            .select(
                "_file", "_row",
                _as_date("gl_fecha").alias("gl_fecha"),
                "fc_serie",
                fc_docn.alias("fc_docn"),
                typed.typed_doc_number("gl_docn").alias("gl_docn"),
                "nom_terce",
                typed.typed_amount("vr_glosa").alias("vr_glosa"),
                "estatus1",
                _as_date("fecha_gl").alias("fecha_gl"),
                typed.typed_account("gr_docn").alias("gr_docn"),
                parsing.serial_to_date("fecha_rep", epoch).alias("fecha_rep"),
                parsing.invoice_label("fc_serie", fc_docn).alias("Factura")))


def reject_reason(c: Column | str = "estatus1") -> Column:
    """Why a status fails the filter: the first matching reason wins."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return (F.when(c.isNull(), "null_status")
            .when(trimmed == "", "empty_status")
            .when(trimmed.isin(*VALID_STATUSES), "padded_status")
            .when(F.upper(trimmed).isin(*VALID_STATUSES), "case_status")
            .otherwise("unknown_status"))


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """The raw rows the status filter drops, each with its reason.

    Together with the clean items they are exactly the input rows.
    """
    return (raw.where(~valid_status())
            .select("_file", "_row", "estatus1", reject_reason().alias("reason")))


def _blank(c: Column) -> Column:
    return F.trim(c) == ""


def text_value_losses(raw: DataFrame) -> DataFrame:
    """Values of kept rows that cleaning loses: present text that does not parse.

    One row per (row, column) among the ids, the amount, the account and the
    filing date; ``raw`` is the text as given. The blank-date placeholder and
    text that parses to zero are no loss.
    """
    kept = raw.where(keep_valid())
    checks = {
        "fc_docn": parsing.parse_doc_number("fc_docn").isNull(),
        "gl_docn": parsing.parse_doc_number("gl_docn").isNull(),
        "vr_glosa": parsing.amount_value("vr_glosa").isNull(),
        "gr_docn": parsing.parse_doc_number("gr_docn").isNull(),
        "fecha_rep": ~parsing.blank_date_text("fecha_rep")
                     & parsing.parse_filing_text("fecha_rep").isNull(),
    }
    entries = [
        F.when(F.col(name).isNotNull() & ~_blank(F.col(name)) & lost,
               F.struct(F.lit(name).alias("column"), F.col(name).alias("raw")))
        for name, lost in checks.items()
    ]
    return (kept.select("_file", "_row", F.explode(F.array(*entries)).alias("loss"))
            .where(F.col("loss").isNotNull())
            .select("_file", "_row", "loss.column", "loss.raw"))


def typed_value_losses(raw: DataFrame) -> DataFrame:
    """Values of kept numeric rows that cleaning loses or bends.

    Fractional ids and accounts, non-finite amounts, NaN filing serials and
    filing serial 0 (which cleans to the epoch day itself).
    """
    kept = raw.where(keep_valid())

    def issue(column: str, name: str, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(column).alias("column"), F.lit(name).alias("issue"),
                                     F.col(column).cast("double").alias("value")))

    amount = F.col("vr_glosa")
    serial = F.col("fecha_rep")
    entries = [issue(c, "fractional_id", typed.has_fraction(c))
               for c in ("fc_docn", "gl_docn", "gr_docn")]
    entries += [
        issue("vr_glosa", "nonfinite_amount", amount.isNotNull() & ~typed.is_finite(amount)),
        issue("fecha_rep", "nan_filing_serial", F.isnan(serial)),
        issue("fecha_rep", "zero_filing_serial", serial == 0),
    ]
    return (kept.select("_file", "_row", F.explode(F.array(*entries)).alias("v"))
            .where(F.col("v").isNotNull())
            .select("_file", "_row", "v.column", "v.issue", "v.value"))


def unparsable_text(column: str) -> Column:
    """True when a present, non-blank raw value fails its column's clean rule."""
    c = F.col(column)
    rules = {
        "fc_docn": parsing.parse_doc_number(c).isNull(),
        "gl_docn": parsing.parse_doc_number(c).isNull(),
        "gr_docn": parsing.parse_doc_number(c).isNull(),
        "vr_glosa": parsing.amount_value(c).isNull(),
        "fecha_rep": ~parsing.blank_date_text(c) & parsing.parse_filing_text(c).isNull(),
        "estatus1": ~valid_status(c),
    }
    lost = rules.get(column, F.lit(False))
    return c.isNotNull() & ~_blank(c) & lost


PROFILED_COLUMNS = ("fc_serie", "fc_docn", "gl_docn", "nom_terce",
                    "vr_glosa", "estatus1", "gr_docn", "fecha_rep")


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blanks, unparsable and distinct values of each raw text column.

    One pass: every row becomes one entry per column (a narrow explode), then
    one aggregation by column computes the counts. Distinct values are
    counted exactly with a second, pre-aggregated group by (column, value).
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                 F.col(c).isNull().alias("is_null"),
                 (F.col(c).isNotNull() & _blank(F.col(c))).alias("is_blank"),
                 unparsable_text(c).alias("is_unparsable"))
        for c in PROFILED_COLUMNS]))
    long = raw.select(entries.alias("e")).select("e.*")
    counts = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_null").alias("nulls"),
        F.count_if("is_blank").alias("blanks"),
        F.count_if("is_unparsable").alias("unparsable"))
    distinct = (long.where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.lit(1).alias("one"))
                .groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (counts.join(distinct, "column", "left")
            .select("column", "rows", "nulls", "blanks", "unparsable",
                    F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values")))


def clean_columns(df: DataFrame) -> DataFrame:
    """Project a frame to the clean item columns, in table order."""
    return df.select(*CLEAN_COLUMNS)

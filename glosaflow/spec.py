"""Names, codes, labels and schemas shared by every job.

The invoice key, the valid status codes, the blank-date placeholder and the
display labels are business values: they must stay exactly as the export
sheets and the finished report spell them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Sheet that holds the data in every delivered workbook.
DATA_SHEET = "Hoja1"

# Invoice key: series, invoice number, patient document number.
KEY = ("fc_serie", "fc_docn", "gl_docn")

# Source-order columns carried from the export sheets.
ORDER = ("_file", "_row")

# Status codes that make an objection row valid, compared exactly.
VALID_STATUSES = ("AI", "C1", "C2", "C3", "CO")

# Placeholder the export writes in an empty filing-date cell.
BLANK_DATE_TEXT = "  -   -"

# Day zero of spreadsheet serial dates (1900 date system).
SERIAL_EPOCH = "1899-12-30"
# Day zero of spreadsheet serial dates in workbooks flagged with the 1904 system.
SERIAL_EPOCH_1904 = "1904-01-01"

# The four item states and the mixed category, in code order.
STATES = ("T1", "T2", "T3", "T4")
MIXED = "T5"
CATEGORIES = STATES + (MIXED,)

# Headline label of each category in the count table.
CATEGORY_LABELS = {
    "T1": "T1 (Radicadas)",
    "T2": "T2 (Con CC y Sin FR)",
    "T3": "T3 (Sin CC y Sin FR)",
    "T4": "T4 (Sin CC y Con FR)",
    "T5": "T5 (Mixtas)",
}

# Sheet name each category is written under in the exported report.
CATEGORY_SHEETS = {
    "T1": "Radicadas",
    "T2": "Con CC y Sin FR",
    "T3": "Sin CC y Sin FR",
    "T4": "Sin CC y Con FR",
    "T5": "Inconsistencias",
}

# Row-type tags of the two-level report.
SUMMARY_ROW = "Resumen Factura"
DETAIL_ROW = "Detalle Ítem"

# Generated report columns: (column name, display name). The four state
# counts follow the report's own order, which lists T4 (Sin CC y Con FR) last.
GENERATED_COLUMNS = (
    ("tipo_de_fila", "Tipo de Fila"),
    ("total_items_factura", "Total Items Factura"),
    ("con_cc_y_con_fr", "Con CC y Con FR"),
    ("con_cc_y_sin_fr", "Con CC y Sin FR"),
    ("sin_cc_y_sin_fr", "Sin CC y Sin FR"),
    ("sin_cc_y_con_fr", "Sin CC y Con FR"),
)

# State code counted by each generated count column.
STATE_COUNT_COLUMNS = (
    ("con_cc_y_con_fr", "T1"),
    ("con_cc_y_sin_fr", "T2"),
    ("sin_cc_y_sin_fr", "T3"),
    ("sin_cc_y_con_fr", "T4"),
)

# Business columns of the report: (clean column, output column, display name),
# in report order.
REPORT_COLUMNS = (
    ("fc_serie", "serie", "Serie"),
    ("fc_docn", "n_factura", "N° Factura"),
    ("Factura", "factura", "Factura"),
    ("gl_docn", "no_paciente_gl_docn", "No. Paciente (Gl_docn)"),
    ("nom_terce", "entidad", "Entidad"),
    ("gl_fecha", "fecha_objecion", "Fecha Objeción"),
    ("fecha_gl", "fecha_contestacion", "Fecha Contestación"),
    ("fecha_rep", "fecha_radicado", "Fecha Radicado"),
    ("gr_docn", "cuenta_de_cobro", "Cuenta de Cobro"),
    ("estatus1", "estatus", "Estatus"),
    ("vr_glosa", "valor_glosa", "Valor Glosa"),
)

# Ten business columns of an export sheet.
RAW_COLUMNS = (
    "gl_fecha", "fc_serie", "fc_docn", "gl_docn", "nom_terce",
    "vr_glosa", "estatus1", "fecha_gl", "gr_docn", "fecha_rep",
)

# Raw rows of text-typed export sheets.
RAW_TEXT_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("gl_fecha", T.TimestampNTZType()),
    T.StructField("fc_serie", T.StringType()),
    T.StructField("fc_docn", T.StringType()),
    T.StructField("gl_docn", T.StringType()),
    T.StructField("nom_terce", T.StringType()),
    T.StructField("vr_glosa", T.StringType()),
    T.StructField("estatus1", T.StringType()),
    T.StructField("fecha_gl", T.TimestampNTZType()),
    T.StructField("gr_docn", T.StringType()),
    T.StructField("fecha_rep", T.StringType()),
])

# Raw rows of sheets whose cells came out numeric.
RAW_TYPED_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("gl_fecha", T.DateType()),
    T.StructField("fc_serie", T.StringType()),
    T.StructField("fc_docn", T.DoubleType()),
    T.StructField("gl_docn", T.DoubleType()),
    T.StructField("nom_terce", T.StringType()),
    T.StructField("vr_glosa", T.DoubleType()),
    T.StructField("estatus1", T.StringType()),
    T.StructField("fecha_gl", T.DateType()),
    T.StructField("gr_docn", T.DoubleType()),
    T.StructField("fecha_rep", T.DoubleType()),
])

# A binary-file listing of delivered workbooks.
WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Clean item table.
CLEAN_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("gl_fecha", T.DateType()),
    T.StructField("fc_serie", T.StringType()),
    T.StructField("fc_docn", T.LongType()),
    T.StructField("gl_docn", T.LongType()),
    T.StructField("nom_terce", T.StringType()),
    T.StructField("vr_glosa", T.DoubleType()),
    T.StructField("estatus1", T.StringType()),
    T.StructField("fecha_gl", T.DateType()),
    T.StructField("gr_docn", T.LongType()),
    T.StructField("fecha_rep", T.DateType()),
    T.StructField("Factura", T.StringType()),
])

CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)


class SchemaMismatch(ValueError):
    """An input table lacks a required column or carries it with the wrong type."""


def check_schema(df: DataFrame, expected: T.StructType, what: str,
                 accept: dict[str, tuple[T.DataType, ...]] | None = None) -> None:
    """Fail before any job starts unless ``df`` has every column of ``expected``.

    Extra columns are allowed. ``accept`` lists further types tolerated for a
    column, e.g. a timestamp where a date is expected.
    """
    accept = accept or {}
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
            continue
        allowed = (field.dataType,) + accept.get(field.name, ())
        if actual[field.name] not in allowed:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))

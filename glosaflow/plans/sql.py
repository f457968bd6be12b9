"""Building blocks of the DuckDB reference SQL used to test the Spark jobs.

Each job module holds the full reference SQL of its queries as constants,
written independently of the Spark plans: classification takes the long
way (one window per state, a union of pure keys and an anti join), so a
test that compares the two checks the one-rollup rewrite as well.

The fragments here are common table expressions over the views
``glosa_rows`` and ``glosa_rows_typed``.
"""

from __future__ import annotations

# Document number rule for text cells: drop '.', then a signed 64-bit integer.
def _docn(col: str) -> str:
    t = f"replace({col}, '.', '')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


_AMOUNT_TEXT = "replace(vr_glosa, ',', '.')"
AMOUNT_VALUE = (
    f"CASE WHEN regexp_full_match({_AMOUNT_TEXT}, "
    r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"AND isfinite(TRY_CAST({_AMOUNT_TEXT} AS DOUBLE)) THEN TRY_CAST({_AMOUNT_TEXT} AS DOUBLE) END"
)

_FILING_RE = "'([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})'"


def _part(i: int) -> str:
    return f"CAST(regexp_extract(fecha_rep, {_FILING_RE}, {i}) AS INTEGER)"


FILING_PARSED = (
    f"CASE WHEN regexp_full_match(fecha_rep, {_FILING_RE}) "
    f"AND {_part(4)} <= 23 AND {_part(5)} <= 59 AND {_part(6)} <= 59 "
    f"THEN TRY_CAST(regexp_extract(fecha_rep, {_FILING_RE}, 1) || '-' || "
    f"lpad(regexp_extract(fecha_rep, {_FILING_RE}, 2), 2, '0') || '-' || "
    f"lpad(regexp_extract(fecha_rep, {_FILING_RE}, 3), 2, '0') AS DATE) END"
)
FILING_DATE = f"CASE WHEN contains(fecha_rep, '  -   -') THEN NULL ELSE {FILING_PARSED} END"

VALID = "estatus1 IN ('AI', 'C1', 'C2', 'C3', 'CO')"

# Clean items of glosa_rows.
CLEAN_CTE = f"""
clean0 AS (
  SELECT _file, _row, CAST(gl_fecha AS DATE) AS gl_fecha, fc_serie,
         {_docn('fc_docn')} AS fc_docn, {_docn('gl_docn')} AS gl_docn, nom_terce,
         COALESCE({AMOUNT_VALUE}, 0.0) AS vr_glosa, estatus1,
         CAST(fecha_gl AS DATE) AS fecha_gl,
         COALESCE({_docn('gr_docn')}, 0) AS gr_docn,
         {FILING_DATE} AS fecha_rep
  FROM glosa_rows WHERE {VALID}
),
clean AS (
  SELECT *, fc_serie || CAST(fc_docn AS VARCHAR) AS Factura FROM clean0
)"""

STATE = ("CASE WHEN gr_docn <> 0 AND fecha_rep IS NOT NULL THEN 'T1' "
         "WHEN gr_docn <> 0 THEN 'T2' WHEN fecha_rep IS NULL THEN 'T3' ELSE 'T4' END")

ITEM_COLUMNS = ("_file, _row, gl_fecha, fc_serie, fc_docn, gl_docn, nom_terce, vr_glosa, "
                "estatus1, fecha_gl, gr_docn, fecha_rep, Factura, item_state")


def classified_cte(source: str = "clean", null_safe: bool = False,
                   name: str = "classified") -> str:
    """Classification the long way: a window per state, pure keys, an anti join.

    Helper relations are prefixed with ``name``, so that both key modes can
    appear in one statement.
    """
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    pure = "\n  UNION ALL ".join(
        f"SELECT {ITEM_COLUMNS}, '{s}' AS category FROM {name}_purity WHERE p{s}" for s in
        ("T1", "T2", "T3", "T4"))
    return f"""
{name}_staged AS (SELECT *, {STATE} AS item_state FROM {source}),
{name}_purity AS (
  SELECT *,
    bool_and(item_state = 'T1') OVER w AS pT1, bool_and(item_state = 'T2') OVER w AS pT2,
    bool_and(item_state = 'T3') OVER w AS pT3, bool_and(item_state = 'T4') OVER w AS pT4
  FROM {name}_staged WINDOW w AS (PARTITION BY fc_serie, fc_docn, gl_docn)
),
{name}_pure AS (
  {pure}
),
{name}_keys AS (SELECT DISTINCT fc_serie, fc_docn, gl_docn FROM {name}_pure),
{name} AS (
  SELECT * FROM {name}_pure
  UNION ALL
  SELECT {ITEM_COLUMNS}, 'T5' AS category FROM {name}_staged s
  WHERE NOT EXISTS (SELECT 1 FROM {name}_keys k WHERE k.fc_serie {eq} s.fc_serie
                    AND k.fc_docn {eq} s.fc_docn AND k.gl_docn {eq} s.gl_docn)
)"""


LABELS_CTE = """
labels(category, label) AS (VALUES ('T1', 'T1 (Radicadas)'), ('T2', 'T2 (Con CC y Sin FR)'),
  ('T3', 'T3 (Sin CC y Sin FR)'), ('T4', 'T4 (Sin CC y Con FR)'), ('T5', 'T5 (Mixtas)'))"""


def exact_sum(col: str = "vr_glosa") -> str:
    """Exact decimal sum rounded to six places, as a double."""
    return f"CAST(round(sum(CAST({col} AS DECIMAL(38,10))), 6) AS DOUBLE)"


def summaries_cte(source: str = "classified") -> str:
    """Summary rows per (category, invoice) over classified items."""
    first = ", ".join(f"first({c} ORDER BY _file, _row) AS {c}"
                      for c in ("Factura", "nom_terce", "gl_fecha", "fecha_gl", "fecha_rep"))
    return f"""
summaries AS (
  SELECT category, fc_serie, fc_docn, gl_docn, {first},
         {exact_sum()} AS vr_glosa,
         count(*) AS total_items_factura,
         count(*) FILTER (WHERE item_state = 'T1') AS con_cc_y_con_fr,
         count(*) FILTER (WHERE item_state = 'T2') AS con_cc_y_sin_fr,
         count(*) FILTER (WHERE item_state = 'T3') AS sin_cc_y_sin_fr,
         count(*) FILTER (WHERE item_state = 'T4') AS sin_cc_y_con_fr
  FROM {source} GROUP BY category, fc_serie, fc_docn, gl_docn
)"""

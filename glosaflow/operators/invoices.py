"""Invoices: item states, the per-invoice rollup and the filing categories.

An invoice is every clean item sharing ``(fc_serie, fc_docn, gl_docn)``,
with nulls grouped together. Everything the report needs about an invoice —
its category, item and state counts, amount and first-item values — comes
from **one** aggregation by that key. Partial aggregation before the shuffle
shrinks even a hot invoice holding a third of all rows to one row per input
partition, so no task ever holds a whole invoice.

Items get their category back through a null-safe equi-join with the rollup.
Both sides of that join are shuffled on the rewritten null-safe key, which
lets adaptive execution split a skewed invoice's partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosaflow.spec import KEY, MIXED, ORDER, STATES

# Exact money arithmetic: amounts are summed as decimals, then rounded. Ten
# billion amounts below LARGE always fit. The others, which no real invoice
# has, get a sum of their own, so they never swallow the amounts beside them.
AMOUNT_DECIMAL = "decimal(38,10)"
LARGE = 1e18
AMOUNT_SCALE = 6

# Values of an invoice's first item (smallest _file, then _row) shown on its summary.
FIRST_VALUE_COLUMNS = ("Factura", "nom_terce", "gl_fecha", "fecha_gl", "fecha_rep")


def has_account(gr_docn: Column | str = "gr_docn") -> Column:
    """An item has a collection account when it is not 0; negatives count."""
    c = F.col(gr_docn) if isinstance(gr_docn, str) else gr_docn
    return F.coalesce(c != 0, F.lit(False))


def has_filing_date(fecha_rep: Column | str = "fecha_rep") -> Column:
    """An item has a filing date when the clean date is present."""
    c = F.col(fecha_rep) if isinstance(fecha_rep, str) else fecha_rep
    return c.isNotNull()


def item_state() -> Column:
    """T1 account and date; T2 account only; T3 neither; T4 date only."""
    acc, filed = has_account(), has_filing_date()
    return (F.when(acc & filed, "T1").when(acc, "T2")
            .when(filed, "T4").otherwise("T3"))


def _state_text(code: Column) -> Column:
    return F.concat(F.lit("T"), code.cast("string"))


def with_item_state(items: DataFrame) -> DataFrame:
    """Add ``item_state`` to clean items."""
    return items.withColumn("item_state", item_state())


def key_has_null() -> Column:
    """True when any part of the invoice key is null."""
    return F.greatest(*[F.col(k).isNull() for k in KEY])


def exact_total(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the amounts below LARGE, kept as a decimal for further merging.

    Null when there is none.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(F.abs(c) < LARGE, c).try_cast(AMOUNT_DECIMAL))


def large_total(c: Column | str) -> Column:
    """Aggregate: floating-point sum of the amounts from LARGE on; null when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(F.abs(c) >= LARGE, c))


def settle(total: Column | str, large: Column | str) -> Column:
    """The amount as a double: the decimal total rounded to six places plus the large amounts, if any."""
    total = F.round(F.col(total) if isinstance(total, str) else total, AMOUNT_SCALE).cast("double")
    large = F.col(large) if isinstance(large, str) else large
    return F.coalesce(total + large, total, large)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of a double column, rounded to six places."""
    return settle(exact_total(c), large_total(c))


def first_item(*columns: str, order: tuple[str, ...] = ORDER) -> Column:
    """Aggregate: the named values of the first row in source order, nulls kept."""
    return F.min(F.struct(*[F.col(c) for c in order + tuple(columns)]))


def invoice_rollup(items: DataFrame, order: tuple[str, ...] = ORDER) -> DataFrame:
    """One row per invoice key with everything its summary needs.

    Columns: the key; ``items``; ``t1_items`` .. ``t4_items``; ``lo_state`` and
    ``hi_state``, the smallest and largest item state; ``amount_total``, the
    exact decimal sum, and ``amount_large``, the sum of very large amounts;
    ``first``, a struct of the first item's values.
    ``items`` must carry ``item_state``.
    """
    state = F.col("item_state")
    code = F.substring(state, 2, 1).cast("int")
    return (items.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("items"),
        *[F.count_if(state == s).alias(f"{s.lower()}_items") for s in STATES],
        F.min(code).alias("_lo"),
        F.max(code).alias("_hi"),
        exact_total("vr_glosa").alias("amount_total"),
        large_total("vr_glosa").alias("amount_large"),
        first_item(*FIRST_VALUE_COLUMNS, order=order).alias("first"))
        .withColumn("lo_state", _state_text(F.col("_lo")))
        .withColumn("hi_state", _state_text(F.col("_hi")))
        .drop("_lo", "_hi"))


def is_pure() -> Column:
    """An invoice is pure when all of its items share one state."""
    return F.col("lo_state") == F.col("hi_state")


def categories(null_safe: bool = False) -> Column:
    """Filing categories of an invoice, from its rollup row.

    A pure invoice falls under its state, a mixed one under T5. By default a
    pure invoice with a null key part is *also* under T5: its key equals no
    pure key when null equals nothing. With ``null_safe`` keys compare
    null-equal and every invoice has exactly one category.
    """
    pure = is_pure()
    mixed = F.array(F.lit(MIXED))
    if null_safe:
        return F.when(pure, F.array(F.col("lo_state"))).otherwise(mixed)
    return (F.when(pure & key_has_null(), F.array(F.col("lo_state"), F.lit(MIXED)))
            .when(pure, F.array(F.col("lo_state")))
            .otherwise(mixed))


def join_on_key(left: DataFrame, right: DataFrame, how: str = "inner",
                keys: tuple[str, ...] = KEY, null_safe: bool = True) -> DataFrame:
    """Equi-join on ``keys``, keeping the left key columns.

    With ``null_safe`` nulls equal nulls; otherwise a null key part matches
    nothing, as in plain SQL equality.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}")
            for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def item_flags(items: DataFrame) -> DataFrame:
    """Add ``has_account`` and ``has_filing_date`` to clean items."""
    return items.withColumns({"has_account": has_account(), "has_filing_date": has_filing_date()})


def group_all_flag(df: DataFrame, keys: tuple[str, ...], predicate: Column,
                   name: str = "all_rows") -> DataFrame:
    """Mark every row with whether *all* rows of its group satisfy ``predicate``.

    Computed as one aggregation by ``keys`` joined back null-safely rather
    than a window, so a hot group is combined before the shuffle and its rows
    can be split across tasks by the join.
    """
    flags = df.groupBy(*keys).agg(F.bool_and(F.coalesce(predicate, F.lit(False))).alias(name))
    return join_on_key(df, flags, keys=keys)


def mixed_anti_join(items: DataFrame, keys_df: DataFrame, keys: tuple[str, ...] = KEY,
                    null_safe: bool = False) -> DataFrame:
    """Items whose key matches no row of ``keys_df``; by default a null part matches nothing."""
    return join_on_key(items, keys_df.select(*keys), "left_anti", keys=keys, null_safe=null_safe)


def count_invoices(keys: tuple[str, ...] = KEY) -> Column:
    """Aggregate: exact distinct keys, keys with null parts counted as values."""
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def classify_items(items: DataFrame, null_safe: bool = False) -> DataFrame:
    """Clean items with ``item_state`` and ``category``, one row per (item, category).

    By default the items of a pure invoice with a null key part get two rows,
    their state and T5; with ``null_safe`` every item gets exactly one.
    """
    staged = with_item_state(items)
    cats = (invoice_rollup(staged)
            .select(*KEY, categories(null_safe).alias("_categories")))
    return (join_on_key(staged, cats)
            .withColumn("category", F.explode("_categories"))
            .drop("_categories"))


def invoice_summaries(rollup: DataFrame, null_safe: bool = False) -> DataFrame:
    """Summary rows: one per (category, invoice) from the invoice rollup."""
    return (rollup
            .withColumn("category", F.explode(categories(null_safe)))
            .select(
                "category", *KEY,
                *[F.col(f"first.{c}").alias(c) for c in FIRST_VALUE_COLUMNS],
                settle("amount_total", "amount_large").alias("vr_glosa"),
                F.col("items").alias("total_items_factura"),
                F.col("t1_items").alias("con_cc_y_con_fr"),
                F.col("t2_items").alias("con_cc_y_sin_fr"),
                F.col("t3_items").alias("sin_cc_y_sin_fr"),
                F.col("t4_items").alias("sin_cc_y_con_fr")))

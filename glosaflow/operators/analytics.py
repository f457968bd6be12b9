"""Business views over classified items and invoice summaries.

Per-payer, per-month and per-category figures are plain aggregations with
partial aggregation before the shuffle. Top-k reports use ``rank()`` under a
filter, which Spark turns into a per-partition group limit before the
exchange, so only the candidates travel. Money is summed exactly as decimals
(amounts too large for any real invoice have a floating-point sum of their own).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.operators import invoices as inv
from glosaflow.spec import CATEGORIES, KEY, MIXED, STATE_COUNT_COLUMNS

# Lower bounds of the age buckets of unfiled invoices, in days, with their names.
AGE_BUCKETS = (("0-30", 30), ("31-90", 90), ("91-180", 180), ("181-365", 365))
AGE_OVERFLOW = ">365"
AGE_UNKNOWN = "unknown"


def distinct_invoices() -> Column:
    """Aggregate: distinct invoice keys, a null part counting as a value."""
    return F.count_distinct(F.struct(*KEY))


def _zero() -> Column:
    return F.lit(0).cast("long")


def payer_category_summary(items: DataFrame) -> DataFrame:
    """Per (payer text as given, category): distinct invoices, items and amount.

    Items are summed per invoice and payer before they meet their category, so the
    join carries no items and the distinct invoices are a plain count.
    """
    staged = inv.with_item_state(items)
    shares = staged.groupBy(*KEY, F.col("nom_terce").alias("payer")).agg(
        F.count(F.lit(1)).alias("_items"), inv.exact_total("vr_glosa").alias("_total"), inv.large_total("vr_glosa").alias("_large"))
    found = inv.invoice_rollup(staged).select(*KEY, F.explode(inv.categories()).alias("category"))
    return (inv.join_on_key(shares, found).groupBy("payer", "category")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("_items").alias("items"),
                 inv.settle(F.sum("_total"), F.sum("_large")).alias("amount")))


def payer_mixed_rate(rollup: DataFrame) -> DataFrame:
    """Per payer of each invoice's first item: invoices, mixed invoices and their share."""
    return (rollup.groupBy(F.col("first.nom_terce").alias("payer"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(~inv.is_pure()).alias("mixed_invoices"))
            .withColumn("mixed_rate", F.col("mixed_invoices") / F.col("invoices")))


def monthly_category_trend(rollup: DataFrame) -> DataFrame:
    """Per (month of the first item's objection, null-safe category): invoices, items, amount."""
    return (rollup
            .select(F.trunc(F.col("first.gl_fecha"), "month").alias("month"),
                    F.explode(inv.categories(null_safe=True)).alias("category"),
                    "items", "amount_total", "amount_large")
            .groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("items").alias("items"),
                 inv.settle(F.sum("amount_total"), F.sum("amount_large"))
                 .alias("amount")))


def filing_lag_stats(items: DataFrame) -> DataFrame:
    """Days from objection to filing per payer: count, min, max, mean, lower median.

    The lower median is the exact ``percentile_disc(0.5)``, which Spark keeps
    as a count per distinct lag — a few hundred values however many items.
    """
    lag = F.datediff("fecha_rep", "gl_fecha")
    return (items.where(F.col("gl_fecha").isNotNull() & F.col("fecha_rep").isNotNull())
            .select(F.col("nom_terce").alias("payer"), lag.alias("lag"))
            .groupBy("payer")
            .agg(F.count(F.lit(1)).alias("filed_items"), F.min("lag").alias("min_lag"),
                 F.max("lag").alias("max_lag"), F.avg("lag").alias("mean_lag"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)")
                 .cast("int").alias("median_lag")))


def response_lag_stats(items: DataFrame) -> DataFrame:
    """Per payer: items with an objection date, answered, unanswered, early, mean and max days."""
    days = F.datediff("fecha_gl", "gl_fecha")
    answered = F.col("fecha_gl").isNotNull()
    return (items.where(F.col("gl_fecha").isNotNull())
            .groupBy(F.col("nom_terce").alias("payer"))
            .agg(F.count(F.lit(1)).alias("items"), F.count_if(answered).alias("answered"),
                 F.count_if(~answered).alias("unanswered"),
                 F.count_if(answered & (days < 0)).alias("early"),
                 F.avg(days).alias("mean_days"), F.max(days).alias("max_days")))


def _summary_sum(c: str = "vr_glosa") -> Column:
    return inv.exact_sum(c)


def unfiled_amount_by_payer(summaries: DataFrame) -> DataFrame:
    """Per summary payer: unfiled invoices and amount with an account (T2) and without (T3)."""
    unfiled = summaries.where(F.col("category").isin("T2", "T3"))

    def part(cat: str, value: Column) -> Column:
        return F.when(F.col("category") == cat, value)

    amount = F.col("vr_glosa")
    return (unfiled.groupBy(F.col("nom_terce").alias("payer"))
            .agg(F.count_if(F.col("category") == "T2").alias("t2_invoices"),
                 F.coalesce(inv.exact_sum(part("T2", amount)), F.lit(0.0)).alias("t2_amount"),
                 F.count_if(F.col("category") == "T3").alias("t3_invoices"),
                 F.coalesce(inv.exact_sum(part("T3", amount)), F.lit(0.0)).alias("t3_amount")))


def age_bucket(age: Column) -> Column:
    """Bucket of an age in days; negatives fall in the first bucket, null is unknown."""
    out = F.when(age.isNull(), F.lit(AGE_UNKNOWN))
    for name, upper in AGE_BUCKETS:
        out = out.when(age <= upper, F.lit(name))
    return out.otherwise(F.lit(AGE_OVERFLOW))


def aging_unfiled_invoices(summaries: DataFrame, as_of: str = "2025-06-30") -> DataFrame:
    """Unfiled invoices (T2, T3) by age of their objection at ``as_of``, per category."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("gl_fecha"))
    return (summaries.where(F.col("category").isin("T2", "T3"))
            .groupBy("category", age_bucket(age).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("invoices"), _summary_sum().alias("amount")))


def category_amounts(summaries: DataFrame) -> DataFrame:
    """Per category, all five: invoices, items, exact amount and mean amount per invoice."""
    per = (summaries.groupBy("category")
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.sum("total_items_factura").alias("items"), _summary_sum().alias("amount")))
    codes = summaries.sparkSession.createDataFrame([(c,) for c in CATEGORIES], "category string")
    return (F.broadcast(codes).join(per, "category", "left")
            .select("category",
                    F.coalesce("invoices", _zero()).alias("invoices"),
                    F.coalesce("items", _zero()).alias("items"),
                    F.coalesce("amount", F.lit(0.0)).alias("amount"),
                    (F.col("amount") / F.col("invoices")).alias("mean_amount")))


def status_mix_by_category(classified: DataFrame) -> DataFrame:
    """Per (category, status code): item rows and exact amount."""
    return (classified.groupBy("category", "estatus1")
            .agg(F.count(F.lit(1)).alias("items"), inv.exact_sum("vr_glosa").alias("amount")))


def top_payers_by_amount(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` payers with the largest exact amount, ties at the cut kept."""
    per = (items.where(F.col("nom_terce").isNotNull())
           .groupBy(F.col("nom_terce").alias("payer"))
           .agg(inv.exact_sum("vr_glosa").alias("amount"), F.count(F.lit(1)).alias("items")))
    rank = F.rank().over(Window.orderBy(F.col("amount").desc()))
    return per.withColumn("rank", rank).where(F.col("rank") <= k)


def top_invoices_by_amount(summaries: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the ``k`` invoices with the largest amount, ties at the cut kept."""
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("vr_glosa").desc()))
    return (summaries.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("category", *KEY, "nom_terce", "vr_glosa",
                    F.col("total_items_factura").alias("items"), "rank"))


def account_invoice_counts(items: DataFrame) -> DataFrame:
    """Per collection account (not 0): distinct invoices, items, payers and amount."""
    return (items.where(F.col("gr_docn") != 0).groupBy("gr_docn")
            .agg(distinct_invoices().alias("invoices"), F.count(F.lit(1)).alias("items"),
                 F.count_distinct("nom_terce").alias("payers"),
                 inv.exact_sum("vr_glosa").alias("amount")))


def patient_invoice_counts(items: DataFrame) -> DataFrame:
    """Per patient document number: distinct invoices, items, payers and amount."""
    return (items.where(F.col("gl_docn").isNotNull()).groupBy("gl_docn")
            .agg(distinct_invoices().alias("invoices"), F.count(F.lit(1)).alias("items"),
                 F.count_distinct("nom_terce").alias("payers"),
                 inv.exact_sum("vr_glosa").alias("amount")))


def monthly_filing_activity(items: DataFrame) -> DataFrame:
    """Per (filing month, payer): filed items, distinct invoices and amount."""
    return (items.where(F.col("fecha_rep").isNotNull())
            .groupBy(F.trunc("fecha_rep", "month").alias("month"),
                     F.col("nom_terce").alias("payer"))
            .agg(F.count(F.lit(1)).alias("items"), distinct_invoices().alias("invoices"),
                 inv.exact_sum("vr_glosa").alias("amount")))


def mixed_invoice_patterns(summaries: DataFrame) -> DataFrame:
    """For mixed invoices: how often each combination of item states occurs, and its weight."""
    codes = [F.when(F.col(col) > 0, F.lit(state)) for col, state in
             sorted(STATE_COUNT_COLUMNS, key=lambda cs: cs[1])]
    return (summaries.where(F.col("category") == MIXED)
            .groupBy(F.concat_ws("+", *codes).alias("pattern"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("total_items_factura").alias("items"), _summary_sum().alias("amount")))


def audit_sample(summaries: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each (category, invoice) summary independently with probability ``fraction``.

    The draw is a hash of the seed, the category and the key, so the same
    input, fraction and seed give the same sample whatever the partitioning
    or the order of rows.
    """
    bits = 53
    nulls = [F.col(k).isNull() for k in KEY]  # a hash skips nulls, wherever they stand
    draw = F.xxhash64(F.lit(seed), "category", *KEY, *nulls).bitwiseAND(F.lit((1 << bits) - 1))
    return summaries.where(draw.cast("double") < F.lit(fraction * float(1 << bits)))


def month_end_open_balance(items: DataFrame, first_month: str = "2023-01", last_month: str = "2025-06") -> DataFrame:
    """Per payer and month end: items and amount still unfiled, opened and filed in the month.

    Items without an objection date, or filed before it, are left out. Items are
    summed per payer and month first, so the running balance of a payer spans
    one row per month, however many items it has.
    """
    first, last = (F.to_date(F.lit(month + "-01")) for month in (first_month, last_month))
    dated = items.where("gl_fecha is not null and (fecha_rep is null or fecha_rep >= gl_fecha)")

    def event(day: str, opened: int) -> Column:
        return F.struct(F.trunc(day, "month").alias("month"), F.lit(opened == 1).alias("opened"),
                        (F.col("vr_glosa") * opened).alias("change"))

    events = (dated.select(F.col("nom_terce").alias("payer"), "vr_glosa",
                           F.explode(F.array(event("gl_fecha", 1), event("fecha_rep", -1))).alias("e"))
              .select("payer", "vr_glosa", "e.*").where(F.col("month") <= last)
              .withColumn("month", F.greatest("month", F.add_months(first, -1))))
    amounts = {"opened": F.when(F.col("opened"), F.col("vr_glosa")), "filed": F.when(~F.col("opened"), F.col("vr_glosa")),
               "open": F.col("change")}
    monthly = events.groupBy("payer", "month").agg(
        F.count_if("opened").alias("opened_items"), F.count_if(~F.col("opened")).alias("filed_items"),
        *[total(amount).alias(f"{name}_{part}") for name, amount in amounts.items()
          for part, total in (("total", inv.exact_total), ("large", inv.large_total))])
    every_month = monthly.select("payer").distinct().select(
        F.col("payer").alias("_payer"),
        F.explode(F.sequence(F.add_months(first, -1), last, F.expr("interval 1 month"))).alias("_month"))
    so_far = Window.partitionBy("payer").orderBy("month")
    zero = F.lit(0).cast("long")
    balance = (every_month.join(monthly, F.expr("_payer <=> payer and _month = month"), "left")
               .drop("payer", "month").withColumnsRenamed({"_payer": "payer", "_month": "month"})
               .withColumns({c: F.coalesce(c, zero) for c in ("opened_items", "filed_items")})
               .withColumn("open_items", F.sum(F.col("opened_items") - F.col("filed_items")).over(so_far))
               .withColumns({c: F.sum(c).over(so_far) for c in ("open_total", "open_large")}))

    def amount(name: str) -> Column:
        return F.coalesce(inv.settle(f"{name}_total", f"{name}_large"), F.lit(0.0)).alias(f"{name}_amount")

    return (balance.where((F.col("month") >= first) & (F.greatest("open_items", "opened_items", "filed_items") > 0))
            .select("payer", F.last_day("month").alias("month_end"), "open_items", amount("open"),
                    "opened_items", amount("opened"), "filed_items", amount("filed")))


def filing_time_curve(items: DataFrame, as_of: str = "2025-06-30") -> DataFrame:
    """Per payer, the share of items still unfiled after each number of days (Kaplan-Meier).

    Items not filed by ``as_of`` count as at risk until then. Items are counted
    per payer and day first, so a payer's curve spans one row per day.
    """
    end = F.to_date(F.lit(as_of))
    filed = F.coalesce(F.col("fecha_rep") <= end, F.lit(False))
    days = F.greatest(F.date_diff(F.when(filed, F.col("fecha_rep")).otherwise(end), "gl_fecha"), F.lit(0))
    daily = (items.where(F.col("gl_fecha") <= end).groupBy(F.col("nom_terce").alias("payer"), days.alias("days"))
             .agg(F.count(F.lit(1)).alias("items"), F.count_if(filed).alias("filed")))
    from_here = Window.partitionBy("payer").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("payer").orderBy("days")
    return (daily.withColumn("at_risk", F.sum("items").over(from_here)).where("filed > 0")
            .select("payer", "days", "at_risk", "filed",
                    F.product(1 - F.col("filed") / F.col("at_risk")).over(so_far).alias("unfiled_share")))

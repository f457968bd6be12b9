"""Invoices tied together by shared collection accounts: connected components.

The graph is bipartite — invoices on one side, accounts (other than 0) on the
other — and is never expanded into invoice pairs, so an account shared by a
third of all invoices costs one aggregated row, not a quadratic blow-up.
Each round:

1. every account takes the smallest label among its invoices (an
   aggregation, combined before the shuffle);
2. every invoice takes the smallest label among its accounts and its own;
3. pointer jumping: every invoice takes its label's own label, which halves
   chains and keeps the number of rounds near the logarithm of the longest
   chain.

A label is an invoice key, compared field by field with nulls first, so at
the fixed point every invoice holds the smallest key of its group. Labels
are materialized after each round (checkpointed into the session's
checkpoint folder when one is set), which keeps the plan short and lets a
lost executor recompute one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.operators.ordering import materialize
from glosaflow.spec import KEY



class NoConvergence(RuntimeError):
    """The labels still changed after the allowed number of rounds."""


def _node():
    return F.struct(*[F.col(k) for k in KEY])


def component_labels(items: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """One row per invoice: ``node`` (its key struct) and ``label``, its group's smallest key.

    Labels only ever decrease and are drawn from a finite set, so the rounds
    end; ``max_rounds`` optionally bounds them and raises when exceeded.
    """
    edges = materialize(items.where(F.col("gr_docn") != 0)
                        .select(_node().alias("node"), "gr_docn").distinct())
    labels = materialize(items.select(_node().alias("node")).distinct()
                         .withColumn("label", F.col("node")))
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        per_account = (edges.join(labels, "node")
                       .groupBy("gr_docn").agg(F.min("label").alias("label")))
        via = (edges.join(per_account, "gr_docn")
               .groupBy("node").agg(F.min("label").alias("via")))
        stepped = (labels.join(via, "node", "left")
                   .select("node", F.least("label", "via").alias("label")))
        target = stepped.select(F.col("node").alias("_target"), F.col("label").alias("_jump"))
        jumped = (stepped.join(target, F.col("label") == F.col("_target"), "left")
                  .select("node", F.least("label", "_jump").alias("label")))
        jumped = materialize(jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
    raise NoConvergence(f"labels still changing after {max_rounds} rounds")


def linked_invoice_groups(items: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Each invoice with the smallest key of its account-linked group and the group's size."""
    labels = component_labels(items, max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_invoices"))
    return (labels.join(sizes, "label")
            .select(*[F.col(f"node.{k}").alias(k) for k in KEY],
                    F.col("label.fc_serie").alias("group_serie"),
                    F.col("label.fc_docn").alias("group_docn"),
                    F.col("label.gl_docn").alias("group_gl_docn"),
                    "group_invoices"))

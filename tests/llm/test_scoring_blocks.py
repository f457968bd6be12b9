"""Scores of tables with very many partitions. The documents are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from glosaflow.llm import scoring


def test_high_partition_numbers_change_no_score(spark, monkeypatch):
    class FarPartition:
        """Stands for the task context of a partition with a high number; local, so that tasks get its code."""

        @staticmethod
        def get():
            return FarPartition

        @staticmethod
        def partitionId():
            return 700_000

    texts = [(n, f"the other word {n % 4} and more") for n in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    near = sorted(scoring.scored(docs, F.col("doc_id") == 0).collect())
    monkeypatch.setattr(scoring, "TaskContext", FarPartition)
    assert scoring.read_blocks(docs.select("doc_id", F.lit(False).alias("held_out"), "text")).agg(F.max("block")).first()[0] == 700_000 << 20
    assert sorted(scoring.scored(docs, F.col("doc_id") == 0).collect()) == near

"""From raw documents to training tokens, in five stages.

Each stage takes what its predecessor kept and returns the columns of the
documents table; the last returns tokens. ``run`` applies all of them and writes
each result as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glosaflow.llm import jobs, mixing, pieces, private, quality, simhash
from glosaflow.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality.judged(docs, jobs.trusted(jobs.table(spark, folder, "labels")))
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = simhash.near_duplicates(docs, width=4, bits=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return private.redacted(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids of every document."""
    return pieces.encoded(docs, pieces.load_pieces(jobs.model_file()))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs

"""The operators applied to whole tables, with production settings.

Each job takes a session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glosaflow.llm import language, mixing, pieces, private, quality, scoring, sharding, simhash, topk

MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """Whether a document falls in the held-out fold, one of ``parts`` by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def trusted(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), width=4, bits=4)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by pattern and by learned context."""
    return private.summary(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    return topk.top_scores(vectors, F.col("vec_id") % 100 == 0, k=10)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    return quality.judged(table(spark, folder, "documents"), trusted(table(spark, folder, "labels")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal bytes, copies together."""
    return sharding.balanced_shards(table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree and a word model."""
    return scoring.scored(table(spark, folder, "documents"), fold(10))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mixed_sizes(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, their number, and the checksum of the text they spell."""
    model = pieces.load_pieces(model_file())
    tokens = pieces.decoded(pieces.encoded(table(spark, folder, "documents"), model), model)
    return tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
                         F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identified(table(spark, folder, "documents"), fold(5))

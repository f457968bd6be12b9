"""Exact highest inner products, pruned by segment statistics from coarse to fine.

A vector cut into segments has a mean and a deviation per segment. For any two
vectors these bound the squared distance from below, and with it the inner
product from above: segment by segment, it is at most
``length * (mean * mean + deviation * deviation)``. A few segments give a first
bound for every pair. The exact scores of the pairs with the best bounds set a
threshold; pairs above it get the bound of more segments, and only what is left
is scored exactly, in whole numbers.

Queries and candidates meet in cells of bounded size: one block of queries and
one block of candidates each. A cell returns its best rows per query, and a
window keeps the best of all cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosaflow.llm.stored import stored

SEGMENTS = (4, 16)
QUERIES, CANDIDATES = 2048, 16384


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return out


def _width(*columns: pa.ChunkedArray) -> int:
    return max(1, *(int(np.diff(c.combine_chunks().offsets.to_numpy()).max(initial=0)) for c in columns))


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that a dot product bounds the inner product."""
    size = -(-vectors.shape[1] // segments)
    cut = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1]))).reshape(len(vectors), segments, size)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(size)


def best_in_cell(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position of the query, id, score) of each query's k best rows, ties to the smaller id."""
    coarse, fine = (_statistics(rows, s) for s in SEGMENTS)
    found = []
    for at in range(0, len(queries), 128):
        part = queries[at:at + 128]
        coarse_part, fine_part = (_statistics(part, s) for s in SEGMENTS)
        bounds = coarse_part @ coarse.T
        for i, query in enumerate(part):
            bound = bounds[i]
            bound[ids == query_ids[at + i]] = -np.inf
            keep = np.flatnonzero(bound > -np.inf)
            if len(keep) > k:
                slack = 1e-9 * (np.abs(coarse_part[i]).sum() * np.abs(coarse).max() + 1)
                first = np.argpartition(bound, -k)[-k:]
                least = (rows[first] @ query).min()
                keep = np.flatnonzero(bound >= least - slack)
                keep = keep[fine[keep] @ fine_part[i] >= least - slack]
            scores = rows[keep] @ query
            best = np.lexsort((ids[keep], -scores))[:k]
            found.append((np.full(len(best), at + i), ids[keep][best], scores[best]))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the k highest inner products per query.

    ``vectors`` has vec_id and whole-number components in ``vector``. Every row
    is a candidate for every query with another vec_id; shorter vectors count
    as filled up with zeros. Ties go to the smaller vec_id; fewer candidates
    than k give fewer rows; null vectors take no part. Scores must fit 64 bits.
    """
    vectors = stored(vectors.where("vector is not null and vec_id is not null")
                     .select("vec_id", "vector", is_query.alias("is_query")), "topk")
    count, queries = vectors.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    across, down = max(1, -(-queries // QUERIES)), max(1, -(-count // CANDIDATES))

    def cells(df: DataFrame, own: int, other: int, order: tuple[str, str]) -> DataFrame:
        return (df.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(own)))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))
                .select((F.col(order[0]) * down + F.col(order[1])).alias("cell"), "vec_id", "vector"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        width = _width(left["vector"], right["vector"])
        query_ids = left["vec_id"].to_numpy()
        query, ids, scores = best_in_cell(_matrix(left["vector"], width), query_ids,
                                          _matrix(right["vector"], width), right["vec_id"].to_numpy(), k) \
            if left.num_rows and right.num_rows else (np.zeros(0, np.int64),) * 3
        return pa.table({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    asked = cells(vectors.where("is_query"), across, down, ("own", "other"))
    offered = cells(vectors, down, across, ("other", "own"))
    best = (asked.groupBy("cell").cogroup(offered.groupBy("cell"))
            .applyInArrow(compare, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))

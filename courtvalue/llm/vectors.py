"""Vectors in blocks: usable rows, grouping, and merging of the best found per block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x array<double>) whose vector is not null and has finite components only.

    Vectors of another length than most have take no part either.
    """
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(F.size("x") > 0)
    rows = rows.where(F.coalesce(finite, F.lit(False)))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (common["size"] if common else 0))


def blocks(rows: DataFrame, *keys: Column) -> DataFrame:
    """One row per value of the keys with its ``ids`` and flattened ``values``; the caller bounds the groups."""
    grouped = rows.groupBy(*keys).agg(F.collect_list(F.struct("vec_id", "x")).alias("_r"))
    return grouped.withColumns({"ids": F.col("_r.vec_id"), "values": F.flatten(F.col("_r.x"))}).drop("_r")


def matrix(batch: pa.RecordBatch, row: int, ids: str, values: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block."""
    own = batch.column(ids)[row].values.to_numpy(zero_copy_only=False)
    flat = batch.column(values)[row].values.to_numpy(zero_copy_only=False)
    return own, flat.reshape(len(own), -1)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores and their ids, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows (query_id, vec_id, score) of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return rows.select("query_id", "rank", "vec_id", "score")


def flat_hits(queries: list[np.ndarray], ids: list[np.ndarray], scores: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
    """Rows (query_id, vec_id, score) of the hits; a score of minus infinity is no hit."""
    none = [np.zeros(0, np.int64)]
    query = np.concatenate([np.repeat(q, s.shape[1]) for q, s in zip(queries, scores, strict=True)] or none)
    score = np.concatenate([s.ravel() for s in scores] or none).astype(np.float64)
    vec = np.concatenate([i.ravel() for i in ids] or none)
    real = score > -np.inf
    return pa.RecordBatch.from_arrays(
        [pa.array(query[real]), pa.array(vec[real]), pa.array(score[real]).cast(kind)], ["query_id", "vec_id", "score"]
    )

"""Approximate nearest neighbours by inner product with balanced posting lists.

Vectors are kept in lists around centroids; a vector near a boundary is in several.
A query finds its nearest centroids through a neighbour graph, drops lists that are
much farther than the nearest once the others hold enough vectors, and is compared
with all vectors of those.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.metric_tree import distances, lifted
from courtvalue.llm.vectors import best_of, blocks, flat_hits, matrix, ranked, usable
from courtvalue.session import ensure_checkpoint_dir

#: Rows the centroids are learned from at most, vectors wanted in a list, and most centroids.
SAMPLE, LIST, CENTROIDS = 16_384, 256, 1024

#: A vector is in all lists nearer than this ratio of its nearest one, in COPIES at most.
CLOSURE, COPIES = 1.08, 4

#: Lists searched for a query: those within this ratio of the nearest, and PROBES at most. If they hold
#: fewer than ENOUGH times the wanted vectors, further lists are searched until they do.
RATIO, PROBES, ENOUGH = 1.35, 64, 4

#: Vectors of a list, or queries for it, that are compared in one task.
PART = 4096


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Cluster means; a cluster that is too large looks farther away, so sizes even out."""
    rng = np.random.default_rng(3)
    centroids = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    burden = np.zeros(len(centroids))
    for _ in range(rounds):
        far = distances(sample, centroids) ** 2
        owner = (far + burden).argmin(1)
        size = np.bincount(owner, minlength=len(centroids))
        burden += 0.05 * far.min(1).mean() * (size * len(centroids) / len(sample) - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    # Centroids of equal vectors are equal but for rounding.
    _, first = np.unique(np.round(centroids / max(np.abs(centroids).max(), 1e-300), 9), axis=0, return_index=True)
    return centroids[np.sort(first)]


def neighbour_graph(centroids: np.ndarray, degree: int = 24) -> np.ndarray:
    """For each centroid its nearest ones, and some far ones that keep the graph connected."""
    order = np.argsort(distances(centroids, centroids), axis=1)
    ring = (np.arange(len(centroids))[:, None] + np.array([1, 7, 61])) % len(centroids)
    return np.hstack([order[:, 1 : degree + 1], ring])


def nearest_lists(query: np.ndarray, centroids: np.ndarray, graph: np.ndarray, held: np.ndarray, least: int) -> list[int]:
    """Walk the graph from its first node, nearest first, until PROBES nodes are nearer than all that is left.

    ``held`` is the number of vectors whose nearest centroid each one is. The lists returned hold ``least`` of them, or all.
    """
    far = lambda at: np.sqrt(((centroids[at] - query) ** 2).sum(1))
    seen = np.zeros(len(centroids), dtype=bool)
    seen[0] = True
    start = (float(far([0])[0]), 0)
    todo, best = [start], [(-start[0], 0)]
    while todo:
        d, node = heapq.heappop(todo)
        if len(best) == PROBES and d > -best[0][0]:
            break
        new = np.unique(graph[node])
        new = new[~seen[new]]
        seen[new] = True
        for distance, other in zip(far(new).tolist(), new.tolist(), strict=True):
            if len(best) < PROBES or distance < -best[0][0]:
                heapq.heappush(todo, (distance, other))
                (heapq.heappush if len(best) < PROBES else heapq.heappushpop)(best, (-distance, other))
    best = sorted((-d, node) for d, node in best)
    found = [node for d, node in best if d <= RATIO * best[0][0]]
    if held[found].sum() < least:
        order = [node for _, node in best]
        if held[order].sum() < least:
            order = np.argsort(far(np.arange(len(centroids))), kind="stable").tolist()
        found = order[: max(len(found), int(np.searchsorted(np.cumsum(held[order]), least)) + 1)]
    return found


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """About the k largest inner products of each query row with all other rows.

    ``vectors`` has vec_id and x (array<double>); ``queries`` tells which rows are queries. Returns
    query_id, rank, vec_id and score; ties go to the smaller vec_id. The centroids are learned from the
    SAMPLE rows with the smallest hash; every row is indexed. Lists are cut into parts of bounded size.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    n = vectors.count()
    norm = vectors.agg(F.max(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))).first()[0]
    hashed = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toArrow()["x"].combine_chunks()
    sample = lifted(hashed.values.to_numpy().reshape(len(hashed), -1), norm) if n else np.zeros((1, 2))
    centroids = balanced_centroids(sample, int(np.clip(n // LIST, 1, CENTROIDS)))
    graph = neighbour_graph(centroids)
    held = np.zeros(len(centroids), dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            if search:
                points = np.hstack([flat, np.zeros((len(flat), 1))])
                lists = [nearest_lists(p, centroids, graph, held, ENOUGH * k + 1) for p in points]
            else:
                far = distances(lifted(flat, norm), centroids)
                order = np.argsort(far, axis=1)[:, :COPIES]
                near = np.take_along_axis(far, order, 1)
                lists = [o[d <= CLOSURE * d[0]].tolist() for o, d in zip(order, near, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))], ["vec_id", "x", "lists"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, x = matrix(batch, row, "ids", "values")
                own, points = matrix(batch, row, "query_ids", "query_values")
                scores = np.where(ids == own[:, None], -np.inf, points @ x.T)
                scores, found = best_of(scores, np.broadcast_to(ids, scores.shape), k)
                yield flat_hits([own], [found], [scores], pa.float64())

    def listed(rows: DataFrame, search: bool) -> DataFrame:
        placed = rows.select("vec_id", "x").mapInArrow(lambda b: place(b, search), "vec_id long, x array<double>, lists array<long>")
        placed = placed.select("vec_id", "x", F.posexplode("lists").alias("place", "list")).checkpoint()
        if not search:
            for node, size in placed.where("place = 0").groupBy("list").count().collect():  # CENTROIDS at most
                held[node] = size
        placed = placed.drop("place")
        # One row per centroid, CENTROIDS at most.
        parts = placed.groupBy("list").agg(F.ceil(F.count("vec_id") / PART).alias("parts"))
        part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
        return blocks(placed.join(F.broadcast(parts), "list"), F.col("list"), part.alias("part")).drop("part")

    lists = listed(vectors, False)
    asked = listed(vectors.where(queries), True).toDF("list", "query_ids", "query_values")
    found = lists.join(asked, "list").mapInArrow(compare, "query_id long, vec_id long, score double")
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth embedding against all; zero vectors take no part."""
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).where(F.exists("x", lambda v: v != 0))
    return nearest(rows, F.col("vec_id") % 20 == 0)

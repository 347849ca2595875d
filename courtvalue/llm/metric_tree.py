"""Exact top-k search by inner product over M-trees.

An M-tree keeps vectors in pages. Each page has a routing vector, a covering radius
and its distance to the parent's routing vector, so the triangle inequality rules out
pages and entries, often before a distance to them is computed. One more component
gives all vectors of a tree the same norm; then the largest inner product is the
smallest distance, which is a metric.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtvalue.llm.vectors import best_of, blocks, flat_hits, matrix, ranked, usable
from courtvalue.session import ensure_checkpoint_dir

#: Vectors in a tree and in a page, queries searched together.
TREE, PAGE, QUERIES = 8192, 128, 1024

#: Distances are compared with this tolerance, so rounding never drops an entry.
SLACK = 1e-6

TREE_SCHEMA = (
    "tree long, ids array<long>, values array<double>, page_start array<long>, routing array<double>, "
    "radius array<double>, to_parent array<double>, to_routing array<double>, norm double"
)


def lifted(x: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with one more component that makes the squared norm ``norm``."""
    return np.hstack([x, np.sqrt(np.maximum(norm - (x * x).sum(1), 0))[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def build_tree(tree: int, ids: np.ndarray, x: np.ndarray) -> dict:
    """Split the vectors at far-apart routing vectors until every page is small enough."""
    norm = float((x * x).sum(1).max())
    points = lifted(x, norm)
    todo, pages = [np.arange(len(ids))], []
    while todo:
        own = todo.pop()
        if len(own) <= PAGE:
            pages.append(own)
            continue
        first = own[np.argmax(distances(points[own[:1]], points[own])[0])]
        second = own[np.argmax(distances(points[[first]], points[own])[0])]
        lean = np.subtract(*distances(points[[first, second]], points[own]))
        half = np.argsort(lean, kind="stable")  # equal halves, also when all vectors are alike
        todo += [own[half[: len(own) // 2]], own[half[len(own) // 2 :]]]
    root = points.mean(0, keepdims=True)
    routing, radius, to_routing = [], [], []
    for own in pages:
        centre = points[own].mean(0, keepdims=True)
        chosen = points[own[[np.argmin(distances(centre, points[own])[0])]]]
        routing.append(chosen[0])
        to_routing.append(distances(chosen, points[own])[0])
        radius.append(to_routing[-1].max())
    order = np.concatenate(pages)
    return {
        "tree": tree, "ids": ids[order], "values": x[order].ravel(),
        "page_start": np.cumsum([0, *map(len, pages)]), "routing": np.concatenate([*root, *routing]),
        "radius": np.array(radius), "to_parent": distances(root, np.array(routing))[0],
        "to_routing": np.concatenate(to_routing), "norm": norm,
    }


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids [query, k] of the best entries other than the query itself.

    Each query visits its pages nearest bound first and stops when no page can hold a better
    entry; queries that are at the same page are compared with it together.
    """
    ids, starts = tree["ids"], tree["page_start"]
    x = tree["values"].reshape(len(ids), -1)
    routing = tree["routing"].reshape(-1, x.shape[1] + 1)
    flat = np.hstack([queries, np.zeros((len(queries), 1))])
    length = (queries * queries).sum(1) + tree["norm"]
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), dtype=np.int64)

    def reach(q: np.ndarray) -> np.ndarray:
        """Distance within which an entry can still be among the best."""
        return np.sqrt(np.maximum(length[q] - 2 * scores[q, -1], 0)) + SLACK * (1 + np.sqrt(length[q]))

    to_root = distances(flat, routing[:1])
    bound = np.maximum(np.abs(to_root - tree["to_parent"]) - tree["radius"], 0)
    exact = np.full(bound.shape, np.nan)
    active = np.arange(len(queries))
    while len(active):
        page = bound[active].argmin(1)
        still = np.isfinite(bound[active, page]) & (bound[active, page] <= reach(active))
        active, page = active[still], page[still]
        for p in np.unique(page):
            at = active[page == p]
            new = np.isnan(exact[at, p])
            if new.any():  # only now is the distance to the routing vector needed
                some = at[new]
                exact[some, p] = distances(flat[some], routing[[p + 1]])[:, 0]
                bound[some, p] = np.maximum(bound[some, p], exact[some, p] - tree["radius"][p])
            at = at[bound[at, p] <= reach(at)]
            if not len(at):
                continue
            bound[at, p] = np.inf
            span = np.arange(starts[p], starts[p + 1])
            near = np.abs(exact[at, p][:, None] - tree["to_routing"][span]) <= reach(at)[:, None]
            span, near = span[near.any(0)], near[:, near.any(0)]
            hits = np.where(near & (ids[span] != query_ids[at][:, None]), queries[at] @ x[span].T, -np.inf)
            scores[at], found[at] = best_of(
                np.hstack([scores[at], hits]), np.hstack([found[at], np.broadcast_to(ids[span], hits.shape)]), k
            )
    return scores, found


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The k largest inner products of each query row with all other rows, exactly.

    ``vectors`` has vec_id and x (array<double>); ``queries`` tells which rows are queries. Returns
    query_id, rank (from 1), vec_id and score (double); ties go to the smaller vec_id, and there are
    fewer rows if there are fewer candidates. Rows that share the query's vec_id aren't candidates.
    Trees and query blocks have a bounded size and meet in pairs, so memory doesn't grow with the input.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    n_trees = -(-vectors.count() // TREE) or 1
    n_blocks = -(-vectors.where(queries).count() // QUERIES) or 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = build_tree(batch.column("tree")[row].as_py(), *matrix(batch, row, "ids", "values"))
                yield pa.RecordBatch.from_pylist([tree])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = {c: batch.column(c)[row] for c in ("ids", "values", "page_start", "routing", "radius", "to_parent", "to_routing")}
                tree = {c: v.values.to_numpy(zero_copy_only=False) for c, v in tree.items()} | {"norm": batch.column("norm")[row].as_py()}
                own, points = matrix(batch, row, "query_ids", "query_values")
                scores, ids = search_tree(tree, own, points, k)
                yield flat_hits([own], [ids], [scores], pa.float64())

    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    trees = blocks(vectors, spread(n_trees, 1).alias("tree")).mapInArrow(build, TREE_SCHEMA).checkpoint()
    asked = blocks(vectors.where(queries), spread(n_blocks, 2).alias("block"))
    every_tree = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_trees - 1).cast("long")))
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), every_tree.alias("tree"))
    found = trees.join(asked, "tree").mapInArrow(search, "query_id long, vec_id long, score double")
    return ranked(found, k)


def quantized_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth embedding against all, on components scaled to integers."""
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    rows = rows.select("vec_id", F.transform("x", lambda v: F.floor(v * 64).cast("double")).alias("x"))
    return top_k(rows, F.col("vec_id") % 20 == 0).withColumn("score", F.col("score").cast("long"))

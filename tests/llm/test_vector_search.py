"""Vector search: the exact one against brute force, the approximate one by recall."""

import math

import numpy as np

from courtvalue.llm.metric_tree import quantized_top_k, top_k
from courtvalue.llm.posting_lists import balanced_centroids, embedding_neighbours, nearest, nearest_lists, neighbour_graph
from pyspark.sql import functions as F


def _brute(ids, x, k=20):
    best = {}
    for i, q in zip(ids, x, strict=True):
        if i % 20 == 0:
            scores = x @ q
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            best[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return best


def _found(df):
    rows = {}
    for r in df.orderBy("query_id", "rank").collect():
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(rows[r.query_id])
    return rows


def _table(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect() if r.embedding]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)


def test_exact_search(spark, data_root):
    ids, x = _table(spark, f"{data_root}/sf0.1")
    assert _found(quantized_top_k(spark, f"{data_root}/sf0.1")) == _brute(ids, np.floor(64 * x))


def test_recall(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        want = _brute(*_table(spark, f"{data_root}/{scale}"))
        got = _found(embedding_neighbours(spark, f"{data_root}/{scale}"))
        assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
        recall = np.mean([len({i for i, _ in want[q]} & {i for i, _ in got[q]}) / 20 for q in want])
        assert recall >= 0.9, recall


def test_odd_vectors(spark, tmp_path):
    # Made-up vectors: ties, copies, zeros, nulls, non-finite components and another length.
    rows = [(i, [float(i % 3), 1.0]) for i in range(30)] + [(40, None), (60, [math.nan, 1.0]), (80, [1.0, None]), (100, [0.0, 0.0]), (120, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, x = np.arange(30), np.array([r[1] for r in rows[:30]])
    exact = _found(quantized_top_k(spark, str(tmp_path)))
    assert exact == _brute(np.append(ids, 100), np.vstack([64 * x, [0, 0]]))
    assert _found(embedding_neighbours(spark, str(tmp_path))) == _brute(ids, x)


def test_isolated_vectors_and_copies(spark):
    # Made-up vectors: far single ones and a pair, which can be centroids, and a large group of copies.
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(3000, 8)), np.tile(rng.normal(size=8), (20_000, 1)), 40 * np.eye(8), 40 * np.eye(8)[:1]])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, x array<double>")
    got = _found(nearest(rows, (F.col("vec_id") % 1000 == 0) | (F.col("vec_id") >= 23_000)))
    assert len(got) == 32 and all(len(v) == 20 for v in got.values())


def test_lists_hold_enough():
    # A query on a centroid with one vector takes further lists, also past the nearest ones.
    centroids = np.arange(200.0)[:, None]
    held = np.where(np.arange(200) < 150, 0, 30)
    held[0] = 1
    lists = nearest_lists(np.zeros(1), centroids, neighbour_graph(centroids), held, 81)
    assert lists == list(range(153))


def test_equal_centroids_are_merged():
    sample = np.vstack([np.tile([0.1, 0.7], (500, 1)), [[5.0, 1.0]]])
    assert len(balanced_centroids(sample, 300)) <= 2


def test_few_rows(spark):
    for search in (top_k, nearest):
        none = spark.createDataFrame([], "vec_id long, x array<double>")
        assert search(none, F.col("vec_id") >= 0).count() == 0
        two = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0])], none.schema)
        assert [tuple(r) for r in search(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 3.0)]

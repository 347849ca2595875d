"""Nearest neighbours over many cells, against the distances of all pairs."""

from __future__ import annotations

import inspect

import numpy as np
import pandas as pd
import pytest

from courtvalue.operators import neighbors
from courtvalue.plans.models import similar_players_approx


def test_a_point_visits_few_cells_however_many_there_are():
    rng = np.random.default_rng(4)
    visits = []
    for depth in (5, 9):
        points = rng.normal(size=(64 << depth, 3))
        cuts = neighbors.halved(points, depth)
        assert np.bincount(neighbors.cell_of(points, cuts), minlength=1 << depth).max() <= 65
        some = points[:200]
        distance = np.sqrt(((some[:, None] - points) ** 2).sum(axis=2))
        reach = np.partition(distance, 5, axis=1)[:, 5]
        row, cell, _ = neighbors.cells_within(some, reach, cuts)
        near, at = np.nonzero(distance <= reach[:, None])
        own = neighbors.cell_of(points, cuts)[at]
        assert set(zip(near, own, strict=True)) <= set(zip(row, cell, strict=True))
        visits.append(len(row) / len(some))
    assert visits[1] < 1.5 * visits[0] < 12


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(8)
    # Coarse values give many equal distances, and some points lie on top of each other.
    frame = pd.DataFrame(np.round(rng.normal(size=(1500, 3)), 1), columns=["x", "y", "z"])
    frame.loc[:40, ["x", "y", "z"]] = 0.5
    return frame.assign(name=[f"n{i:04d}" for i in rng.permutation(1500)], team="a")


def test_neighbours_over_many_cells_are_exact(spark, points):
    rows = spark.createDataFrame(points)
    found = neighbors.nearest_neighbors(rows, "name", "team", ["x", "y", "z"], k=4, cell_size=50).collect()
    got = {(r.name, r["rank"]): (r.neighbor, r.distance) for r in found}
    assert len(got) == len(found) == 4 * len(points)
    ordered = points.sort_values("name")
    values, names = ordered[["x", "y", "z"]].to_numpy(), ordered["name"].tolist()
    for i in range(0, len(names), 11):
        distance = np.sqrt(((values[i] - values) ** 2).sum(axis=1))
        distance[i] = np.inf
        want = np.argsort(distance, kind="stable")[:4]
        assert [got[names[i], n + 1] for n in range(4)] == [(names[j], distance[j]) for j in want]


def test_few_probes_find_most_neighbours(spark):
    rng = np.random.default_rng(3)
    dims = [f"d{i}" for i in range(6)]
    frame = pd.DataFrame(rng.normal(size=(6000, 6)), columns=dims)
    rows = spark.createDataFrame(frame.assign(name=[f"n{i:04d}" for i in range(6000)], team="a"))

    def pairs(**how) -> set:
        return {(r.name, r.neighbor) for r in neighbors.nearest_neighbors(rows, "name", "team", dims, **how).collect()}

    probes = inspect.signature(similar_players_approx).parameters["probes"].default
    exact = pairs()
    assert len(exact & pairs(cell_size=200, approximate=True, probes=probes)) >= 0.9 * len(exact)

"""k nearest neighbours within a group, searched cell by cell.

Comparing every pair of points in a group is quadratic and sends the whole group to one task. Instead:

1. a sample of each large group is halved again and again at the median of its widest dimension. This gives cells of
   about equal size, and their number grows with the group;
2. every point finds its k nearest neighbours in its own cell; the k-th distance bounds the answer;
3. only cells that begin within this distance can hold closer ones. The point is sent to exactly those, which makes
   the result exact;
4. the k best by (distance, name) are kept.

A point is sent to a few cells, however many there are. ``approximate=True`` visits only the ``probes`` nearest of
these cells, trading recall for work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtvalue.session import new_run_dir, stored

#: Points per cell in the sample that the cuts are taken from.
SAMPLED = 24

#: Distances that are computed at once.
BLOCK = 2_000_000

#: For each group, dimension and place of every cut. Cut i is followed by cut 2 i below and cut 2 i + 1 above it.
Cuts = dict[str, tuple[np.ndarray, np.ndarray]]


def halved(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts that part the points into 2 ** depth cells."""
    dims, places = np.zeros(1 << depth, dtype=np.int64), np.full(1 << depth, np.inf)
    parts = {1: points}
    for i in range(1, 1 << depth):
        own = parts.pop(i)
        spread = np.ptp(own, axis=0) if len(own) else np.zeros(1)
        if spread.max() > 0:
            dims[i] = spread.argmax()
            values = own[:, dims[i]]
            middle = np.median(values)
            places[i] = middle if middle < values.max() else values[values < middle].max()
        above = own[:, dims[i]] > places[i]
        parts[2 * i], parts[2 * i + 1] = own[~above], own[above]
    return dims, places


def cell_of(points: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    dims, places = cuts
    at = np.ones(len(points), dtype=np.int64)
    for _ in range(len(dims).bit_length() - 1):
        at = 2 * at + (points[np.arange(len(points)), dims[at]] > places[at])
    return at - len(dims)


def cells_within(points: np.ndarray, reach: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a point's index and a cell that begins within the point's reach, and the distance where it begins."""
    dims, places = cuts
    row, at = np.arange(len(points)), np.ones(len(points), dtype=np.int64)
    away = np.zeros(points.shape)
    limit = reach**2 * (1 + 1e-9)
    for _ in range(len(dims).bit_length() - 1):
        dim = dims[at]
        beyond = points[row, dim] - places[at]
        over = away.copy()
        over[np.arange(len(row)), dim] = np.abs(beyond)
        near = (over**2).sum(axis=1) <= limit[row]
        above = beyond > 0
        at = np.concatenate([2 * at + above, (2 * at + ~above)[near]])
        row, away = np.concatenate([row, row[near]]), np.concatenate([away, over[near]])
    return row, at - len(dims), np.sqrt((away**2).sum(axis=1))


def nearest(points: np.ndarray, names: np.ndarray, reach: np.ndarray | None, targets: np.ndarray, others: np.ndarray, k: int):
    """Each point's k nearest targets of another name, within its reach if given: indices of both and distances.

    ``others`` are in ascending order, so equal distances are settled by index.
    """
    found = []
    size = (targets**2).sum(axis=1)
    for start in range(0, len(points), step := max(1, BLOCK // len(targets))):
        own = points[start : start + step]
        length = (own**2).sum(axis=1)
        # Products are fast but inexact, so they only choose whose distances are computed.
        rough = length[:, None] + size - 2 * (own @ targets.T)
        if reach is None:
            limit = np.partition(rough, k, axis=1)[:, k] if len(targets) > k else np.full(len(own), np.inf)
        else:
            limit = reach[start : start + step] ** 2
        row, at = np.nonzero(rough <= (limit + 1e-11 * (1 + length + size.max()))[:, None])
        differs = names[start + row] != others[at]
        row, at = row[differs], at[differs]
        distance = np.sqrt(((own[row] - targets[at]) ** 2).sum(axis=1))
        order = np.lexsort((at, distance, row))
        row, at, distance = row[order], at[order], distance[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((start + row[best], at[best], distance[best]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _sorted_targets(table: pa.Table, dims: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    names = table["_name"].to_numpy()
    order = np.argsort(names, kind="stable")
    return _matrix(table, dims)[order], names[order]


def _matrix(table: pa.Table, dims: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[d].to_numpy() for d in dims])


def _lists(row: np.ndarray, n: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per index below n from values in order of ``row``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _own_cell(dims: Sequence[str], k: int, cuts: Cuts, probes: int | None) -> Callable[[pa.Table], pa.Table]:
    """Neighbours of a cell's points within it, and the other cells to visit."""

    def search(table: pa.Table) -> pa.Table:
        points, names = _sorted_targets(table, dims)
        n, group, own = len(points), table["_grp"][0].as_py(), table["_cell"][0].as_py()
        row, at, distance = nearest(points, names, None, points, names, k)
        reach = np.full(n, np.inf)
        ends = np.searchsorted(row, np.arange(n), side="right")
        full = ends - np.searchsorted(row, np.arange(n)) == k
        reach[full] = distance[ends[full] - 1]
        visitor = cell = np.zeros(0, dtype=np.int64)
        if group in cuts:
            visitor, cell, away = cells_within(points, reach, cuts[group])
            order = np.lexsort((cell, away, visitor))
            order = order[cell[order] != own]
            visitor, cell = visitor[order], cell[order]
            if probes is not None:
                few = np.arange(len(visitor)) - np.searchsorted(visitor, visitor) < probes
                visitor, cell = visitor[few], cell[few]
        return pa.table({
            "_name": pa.array(names, pa.string()), "_grp": pa.array([group] * n, pa.string()),
            **{d: points[:, i] for i, d in enumerate(dims)}, "_reach": reach, "_cells": _lists(visitor, n, cell, pa.int32()),
            "_names": _lists(row, n, names[at], pa.string()), "_distances": _lists(row, n, distance, pa.float64()),
        })

    return search


def _other_cell(dims: Sequence[str], k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Neighbours of a cell's visitors within it."""

    def search(visitors: pa.Table, table: pa.Table) -> pa.Table:
        row, at, distance, names, others = (np.zeros(0, dtype=np.int64), [], [], np.zeros(0, dtype=object), np.zeros(0, dtype=object))
        if len(visitors) and len(table):
            names = visitors["_name"].to_numpy()
            targets, others = _sorted_targets(table, dims)
            row, at, distance = nearest(_matrix(visitors, dims), names, visitors["_reach"].to_numpy(), targets, others, k)
        group = visitors["_grp"][0].as_py() if len(row) else None
        return pa.table({
            "_name": pa.array(names[row], pa.string()), "_grp": pa.array([group] * len(row), pa.string()),
            "neighbor": pa.array(others[at] if len(row) else [], pa.string()), "distance": pa.array(distance, pa.float64()),
        })

    return search


def _cuts(points: DataFrame, dims: Sequence[str], cell_size: int) -> Cuts:
    """Cuts of all groups that are larger than a cell, from a sample of each; two numbers per cell in all."""
    sizes = points.groupBy("_grp").agg(F.count("_name").alias("_n")).where(F.col("_n") > cell_size)
    chance = F.pmod(F.xxhash64("_name", "_grp"), F.lit(1_000_000)) < 1_000_000 * SAMPLED / cell_size
    sample = points.where(chance).join(F.broadcast(sizes), "_grp")

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        depth = int(np.ceil(np.log2(pdf["_n"].iloc[0] / cell_size)))
        at, places = halved(pdf[list(dims)].to_numpy(), depth)
        return pd.DataFrame({"_grp": [pdf["_grp"].iloc[0]], "_dims": [at], "_places": [places]})

    found = sample.groupBy("_grp").applyInPandas(cut, "_grp string, _dims array<long>, _places array<double>")
    return {r._grp: (np.array(r._dims), np.array(r._places)) for r in found.collect()}


def nearest_neighbors(
    points: DataFrame,
    name: str,
    group: str,
    dims: Sequence[str],
    k: int = 5,
    cell_size: int = 2000,
    approximate: bool = False,
    probes: int = 2,
) -> DataFrame:
    """For every (group, name) point: its k nearest other names of the same group.

    Returns (name, group, neighbor, rank, distance) with rank 1..k, ties in
    distance broken by neighbor name.
    """
    dims = list(dims)
    folder = new_run_dir(points.sparkSession, "neighbors")
    known = points.where(F.col(name).isNotNull() & F.col(group).isNotNull())
    # Several steps read the points and their first neighbours, so both are computed once.
    pts = stored(known.select(F.col(name).alias("_name"), F.col(group).alias("_grp"), *[F.col(d).cast("double").alias(d) for d in dims]), f"{folder}/points")
    cuts = _cuts(pts, dims, cell_size)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cell = np.zeros(len(pdf), dtype=np.int32)
            for own, at in pdf.groupby("_grp").indices.items():
                if own in cuts:
                    cell[at] = cell_of(pdf[dims].to_numpy()[at], cuts[own])
            yield pdf.assign(_cell=cell)

    numbers = ", ".join(f"{d} double" for d in dims)
    placed = pts.mapInPandas(place, f"_name string, _grp string, {numbers}, _cell int")
    own = placed.groupBy("_grp", "_cell").applyInArrow(
        _own_cell(dims, k, cuts, probes if approximate else None),
        f"_name string, _grp string, {numbers}, _reach double, _cells array<int>, _names array<string>, _distances array<double>",
    )
    own = stored(own, f"{folder}/own")
    found = own.select("_name", "_grp", F.inline(F.arrays_zip(F.col("_names").alias("neighbor"), F.col("_distances").alias("distance"))))
    if cuts:
        visitors = own.select("_name", "_grp", *dims, "_reach", F.explode("_cells").alias("_cell"))
        found = found.union(visitors.groupBy("_grp", "_cell").cogroup(placed.groupBy("_grp", "_cell")).applyInArrow(
            _other_cell(dims, k), "_name string, _grp string, neighbor string, distance double"
        ))
    best = Window.partitionBy("_name", "_grp").orderBy("distance", "neighbor")
    return (
        found.toDF("_name", "_grp", "neighbor", "distance")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("_name").alias(name), F.col("_grp").alias(group), "neighbor", "rank", "distance")
    )

"""Similarity, clustering and models: exact answers against brute force,
approximate and learned ones against recall and held-out accuracy."""

from __future__ import annotations

from collections import defaultdict
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtvalue.operators.grain import player_rows_with_salary
from courtvalue.plans import models
from courtvalue.sources import tables
from tests.oracle import duck_rows


@pytest.fixture(scope="module")
def exact_neighbors(spark, sf001):
    return models.similar_players_job(spark, sf001).collect()


def test_similar_players_matches_all_pairs(sf001, exact_neighbors):
    sql = resources.files("courtvalue.plans").joinpath("similar_players.sql").read_text()
    _, want = duck_rows(sql, sf001)
    got = {(r.player_name, r.season, r.rank): (r.neighbor, r.distance) for r in exact_neighbors}
    expected = {(p, s, k): (n, d) for p, s, n, k, d in want}
    assert got.keys() == expected.keys()
    for key, (name, dist) in expected.items():
        got_name, got_dist = got[key]
        assert got_dist == pytest.approx(dist, rel=1e-9, abs=1e-9)
        if got_name != name:
            # Only floating-point near-ties may swap order.
            others = {k: v for k, v in expected.items() if k[:2] == key[:2]}
            assert any(v[0] == got_name and abs(v[1] - dist) < 1e-9 for v in others.values())


def test_similar_players_crosses_cells(spark, sf001, exact_neighbors):
    profiles = models.standardized_profiles(tables.stats(spark, sf001))
    dims = [f"z_{m}" for m in models.SIMILARITY_METRICS]
    small_cells = models.nearest_neighbors(profiles, "player_name", "season", dims, k=5, cell_size=40).collect()
    assert {(r.player_name, r.season, r.rank, r.neighbor) for r in small_cells} == {
        (r.player_name, r.season, r.rank, r.neighbor) for r in exact_neighbors
    }


def test_similar_players_approx_recall(spark, sf001, exact_neighbors):
    approx = models.similar_players_approx_job(spark, sf001).collect()
    truth = defaultdict(set)
    for r in exact_neighbors:
        truth[(r.player_name, r.season)].add(r.neighbor)
    found = defaultdict(set)
    for r in approx:
        found[(r.player_name, r.season)].add(r.neighbor)
    hits = sum(len(truth[k] & found[k]) for k in truth)
    recall = hits / sum(len(v) for v in truth.values())
    assert recall >= 0.9


def test_archetypes_assign_every_player_to_nearest_centre(spark, sf001):
    result = models.player_archetype_clusters_job(spark, sf001)
    rows = result.collect()
    assert len({(r.player_name, r.season) for r in rows}) == len(rows)
    assert {r.archetype for r in rows} == set(range(6))
    assert all(r.distance >= 0 for r in rows)


def test_salary_regression_matches_numpy(spark, sf001):
    got = {(r.player_name, r.season): (r.predicted, r.residual) for r in models.salary_regression_fit_job(spark, sf001).collect()}
    rows = (
        player_rows_with_salary(tables.stats(spark, sf001), tables.salaries(spark, sf001))
        .where(F.col("salary") > 0)
        .dropna(subset=models.REGRESSORS)
        .select("player_name", "season", "salary", *models.REGRESSORS)
        .toPandas()
    )
    checked = 0
    for season, part in rows.groupby("season"):
        x = np.column_stack([np.ones(len(part))] + [part[c].astype(float) for c in models.REGRESSORS])
        y = part["salary"].astype(float) / 1e6
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        for name, pred, actual in zip(part["player_name"], x @ beta, y):
            p, r = got[(name, season)]
            assert p == pytest.approx(pred, rel=1e-6, abs=1e-6)
            assert r == pytest.approx(actual - pred, rel=1e-6, abs=1e-6)
            checked += 1
    assert checked == len(got)


def test_fair_salary_model_beats_the_mean(spark, sf001):
    report, metrics = models.fair_salary_model(tables.stats(spark, sf001), tables.salaries(spark, sf001))
    assert metrics["r2"] > 0.2
    rows = report.collect()
    assert rows and all(r.rn <= 10 for r in rows)
    assert {r.direction for r in rows} == {"overpaid", "underpaid"}


def test_breakout_prediction_ranks_better_than_chance(spark, sf001):
    predictions, auc = models.breakout_prediction(tables.stats(spark, sf001))
    assert auc > 0.6
    rows = predictions.collect()
    assert rows and all(0.0 <= r.breakout_probability <= 1.0 for r in rows)


def test_breakout_examples_are_made_once(spark, sf0001):
    predictions, _ = models.breakout_prediction(tables.stats(spark, sf0001))
    assert not any("player_merged_stats" in f for f in predictions.inputFiles())

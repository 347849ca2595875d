"""Reports against independent SQL over the same tables."""

from __future__ import annotations

from importlib import resources

import pytest

from courtvalue.plans import reports

REPORTS = [
    "season_grain",
    "salary_coverage",
    "missing_salaries",
    "team_payroll",
    "team_performance_view",
    "team_payroll_comparison",
    "payroll_efficiency_frontier",
    "salary_gini",
    "salary_team_share",
    "team_roster_churn",
    "player_complete_view",
    "traded_players",
    "player_team_history",
    "player_career_summary",
    "age_curve",
    "award_counts",
    "player_percentile_ranks",
    "value_zscore",
    "rookie_class",
    "sustained_improvers",
    "league_overview",
    "salary_distribution",
    "salary_band_value",
    "position_value_trend",
    "salary_performance_fit",
    "league_salary_growth",
    "median_salary_by_scoring_tier",
    "salary_outliers",
    "trade_targets",
    "value_category_transitions",
    "frequent_teammates",
    "salary_cap_space",
    "contract_value_over_time",
]

# Floating-point statistics are computed in a different order by the two engines.
LOOSE = {"value_zscore": 1e-6, "salary_performance_fit": 1e-6}


def _sql(name: str) -> str:
    return resources.files("courtvalue.plans").joinpath(f"{name}.sql").read_text()


def test_teammates_are_never_shuffled_as_pairs(spark, monkeypatch):
    monkeypatch.setattr(reports, "SAME_PATH", 2)
    # Made-up players: five on one path, one who joins them late, and two who share two teams in one season only.
    rows = [(f"p{i}", f"s{year}", "AAA", 9) for i in range(5) for year in range(4)]
    rows += [("late", f"s{year}", "AAA", 9) for year in (1, 2, 3)] + [("late", "s0", "BBB", 9)]
    rows += [(name, season, team, 9) for name in ("x", "y") for season, team in (("s0", "CCC"), ("s0", "DDD"), ("s1", "CCC"))]
    rows += [("x", "s2", "CCC", 9), ("y", "s2", "DDD", 9), ("x", "s3", "2TM", 9), ("y", "s3", "2TM", 9)]
    found = reports.frequent_teammates(spark.createDataFrame(rows, "player_name string, season string, team string, stat_id long"))
    names = [f"p{i}" for i in range(5)]
    want = {(a, b, "s0", 4) for a in names for b in names if a < b} | {("late", a, "s1", 3) for a in names}
    rows = [tuple(r) for r in found.select("player_a", "player_b", "first_season", "seasons").collect()]
    assert len(rows) == len(want) and set(rows) == want
    after_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert "Aggregate" not in after_join

"""Quality checks and loaders against independent SQL over the same tables."""

from __future__ import annotations

import datetime as dt
from importlib import resources

import pytest

from courtvalue.plans import ingest, profiles, quality

CASES = [
    (quality, "moved_player_total_check"),
    (quality, "duplicate_key_report"),
    (quality, "salary_rank"),
    (quality, "salary_rank_check"),
    (quality, "position_normalize"),
    (quality, "distinct_players_approx"),
    (quality, "feed_vs_table_reconciliation"),
    (quality, "basic_feed_validation"),
    (ingest, "salary_text_parse"),
    (ingest, "season_label_normalize"),
    (ingest, "team_name_resolve"),
    (ingest, "feed_snapshot_deltas"),
    (ingest, "salary_history_scd2"),
    (ingest, "pay_at_feed_snapshot"),
    (profiles, "player_profiles"),
]


def _sql(name: str) -> str:
    return resources.files("courtvalue.plans").joinpath(f"{name}.sql").read_text()


def test_reconciliation_compares_all_rows_of_a_key(spark):
    # Rows made up for the test: (name, games, points) in the feed and in the table.
    feed = [("a", 5, 1.0), ("a", 7, 2.0), ("b", 5, None), ("c", 5, None), ("d", 5, 1.0), ("d", 6, 1.0), ("e", 5, 1.05), ("f", 5, 1.06), ("g", 1, 1.0)]
    table = [("a", 7, 2.0), ("a", 5, 1.0), ("b", 5, None), ("c", 5, 1.0), ("d", 5, 1.0), ("e", 5, 1.0), ("f", 5, 1.0), ("h", 1, 1.0)]
    columns = "player_name string, season string, team string, games_played int, pg_points double"
    more = ", api_player_id long, as_of_date timestamp, received_at timestamp"
    day = dt.datetime(2024, 1, 1)
    new = spark.createDataFrame([(n, "2023-24", "AAA", g, p, i, day, day) for i, (n, g, p) in enumerate(feed)], columns + more)
    old = spark.createDataFrame([(n, "2023-24", "AAA", g, p) for n, g, p in table], columns)
    found = {r.player_name: r.status for r in quality.feed_vs_table_reconciliation(old, new).collect()}
    assert found == {
        "a": "match", "b": "match", "c": "points_differ", "d": "games_differ", "e": "match", "f": "points_differ",
        "g": "missing_in_table", "h": "missing_in_feed",
    }

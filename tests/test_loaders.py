"""Loaders on small rows made up for the tests: reloads, inserted rows and late deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile

from courtvalue.plans import ingest
from courtvalue.sources import tables


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _basic(spark, *rows):
    base = {"season": "2023-24", "team": "AAA", "position": "PG", "age": 25, "batch_id": "b"}
    return _rows(spark, tables.BASIC_FEED_SCHEMA, [base | {"as_of_date": _day(1), "received_at": _day(2)} | r for r in rows])


def _advanced(spark, *rows):
    base = {"season": "2023-24", "team": "AAA", "scraped_at": _day(1), "page_path": "p"}
    return _rows(spark, tables.ADVANCED_FEED_SCHEMA, [base | r for r in rows])


def _scrape(spark, *rows):
    base = {"page_url": "u", "row_position": 1, "player_name_raw": " Ann ", "season_raw": "2024", "team_raw": "AAA"}
    return _rows(spark, tables.SALARY_SCRAPE_SCHEMA, [base | r for r in rows])


def test_newest_sources_merge(spark):
    basic = _basic(spark, {"api_player_id": 1, "player_name": "Ann", "games_played": 3}, {"api_player_id": 1, "player_name": "Ann", "games_played": 9, "as_of_date": _day(5)})
    advanced = _advanced(
        spark,
        {"player_name": "Ann", "adv_win_shares": 1.0},
        {"player_name": "Ann", "adv_win_shares": 2.0, "scraped_at": _day(3)},
        {"player_name": "Bea", "adv_win_shares": 4.0},
        {"player_name": "Bea", "adv_win_shares": 5.0},
    )
    merged = {r.player_name: (r.source, r.games_played, r.adv_win_shares) for r in ingest.merge_stat_sources(basic, advanced).collect()}
    assert merged == {"Ann": ("both", 9, 2.0), "Bea": ("advanced", None, 5.0)}
    latest = {r.player_name: (r.adv_win_shares, r.ambiguous) for r in ingest.advanced_feed_latest(advanced).collect()}
    assert latest == {"Ann": (2.0, 0), "Bea": (5.0, 1)}


def test_upsert_pairs_inserts_and_repeats(spark):
    base = {"player_name": "Ann", "season": "2023-24", "team": "AAA", "games_played": 1, "age": 30, "loaded_at": _day(1)}
    stats = _rows(spark, tables.STATS_SCHEMA, [base | {"stat_id": 7}, base | {"stat_id": 5}, base | {"stat_id": 9, "player_name": "Bea"}])
    feed = _basic(
        spark,
        {"api_player_id": 4, "player_name": "Ann", "games_played": 10},
        {"api_player_id": 2, "player_name": "Dan", "games_played": 20},
        {"api_player_id": 1, "player_name": "Dan", "games_played": 30},
    )
    merged = ingest.stats_upsert(stats, feed)
    seen = [(r.stat_id, r.player_name, r.games_played, r.age, r.position, r.action) for r in merged.orderBy("stat_id").collect()]
    assert seen == [
        (5, "Ann", 10, 30, None, "updated"),
        (7, "Ann", 10, 30, None, "updated"),
        (9, "Bea", 1, 30, None, "unchanged"),
        (10, "Dan", 30, 25, "PG", "inserted"),
        (11, "Dan", 20, 25, "PG", "inserted"),
    ]
    again = ingest.stats_upsert(merged.drop("action"), feed)
    assert {r.action for r in again.select("action").collect()} == {"unchanged"} and again.count() == 5


def test_late_scrape_gives_full_history(spark):
    scrapes = [{"salary_raw": pay, "scraped_at": _day(n)} for n, pay in ((1, "$1"), (2, "$2"), (3, "$1"))]
    root = tempfile.mkdtemp(prefix="loads-")
    ingest.merge_salary_history(_scrape(spark, scrapes[0], scrapes[2]), root)
    late = ingest.merge_salary_history(_scrape(spark, scrapes[1]), root)
    whole = ingest.salary_history(ingest.salary_observations(_scrape(spark, *scrapes)))
    assert whole.count() == 3 and sorted(late.collect(), key=str) == sorted(whole.select(late.columns).collect(), key=str)


def test_upsert_joins_the_feed_once(spark, sf0001):
    merged = ingest.stats_upsert(tables.stats(spark, sf0001), tables.basic_feed(spark, sf0001))
    known = merged.where("action <> 'inserted'")
    assert known.count() and "Join" not in known._jdf.queryExecution().optimizedPlan().toString()

-- Five nearest other players of the same season by standardized statistics (all pairs, for checking).
WITH pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) AS rn
    FROM player_merged_stats s) WHERE rn = 1),
q AS (SELECT player_name, season, CAST(pg_points AS DOUBLE) AS a, CAST(pg_rebounds AS DOUBLE) AS b,
        CAST(pg_assists AS DOUBLE) AS c, CAST(adv_player_efficiency_rating AS DOUBLE) AS d,
        CAST(adv_win_shares AS DOUBLE) AS e, CAST(adv_value_over_replacement AS DOUBLE) AS f
      FROM pr WHERE games_played >= 20 AND pg_points IS NOT NULL AND pg_rebounds IS NOT NULL AND pg_assists IS NOT NULL
        AND adv_player_efficiency_rating IS NOT NULL AND adv_win_shares IS NOT NULL AND adv_value_over_replacement IS NOT NULL),
z AS (SELECT player_name, season,
        (a - avg(a) OVER w) / stddev_pop(a) OVER w AS a, (b - avg(b) OVER w) / stddev_pop(b) OVER w AS b,
        (c - avg(c) OVER w) / stddev_pop(c) OVER w AS c, (d - avg(d) OVER w) / stddev_pop(d) OVER w AS d,
        (e - avg(e) OVER w) / stddev_pop(e) OVER w AS e, (f - avg(f) OVER w) / stddev_pop(f) OVER w AS f
      FROM q WINDOW w AS (PARTITION BY season)),
pairs AS (SELECT x.player_name, x.season, y.player_name AS neighbor,
        sqrt((x.a - y.a) ^ 2 + (x.b - y.b) ^ 2 + (x.c - y.c) ^ 2 + (x.d - y.d) ^ 2 + (x.e - y.e) ^ 2 + (x.f - y.f) ^ 2) AS distance
      FROM z x JOIN z y ON x.season = y.season AND x.player_name <> y.player_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY player_name, season ORDER BY distance, neighbor) AS INTEGER) AS rank FROM pairs)
SELECT player_name, season, neighbor, rank, distance FROM r WHERE rank <= 5

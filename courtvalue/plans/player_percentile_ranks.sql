-- Player percentile ranks of points, win shares and VORP within the season.
WITH pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) AS rn
    FROM player_merged_stats s) WHERE rn = 1),
q AS (SELECT * FROM pr WHERE games_played >= 20),
r AS (SELECT player_name, season,
  CASE WHEN pg_points IS NOT NULL THEN rank() OVER (PARTITION BY season, pg_points IS NULL ORDER BY pg_points) END AS rp,
  count(pg_points) OVER (PARTITION BY season) AS np,
  CASE WHEN adv_win_shares IS NOT NULL THEN rank() OVER (PARTITION BY season, adv_win_shares IS NULL ORDER BY adv_win_shares) END AS rw,
  count(adv_win_shares) OVER (PARTITION BY season) AS nw,
  CASE WHEN adv_value_over_replacement IS NOT NULL THEN rank() OVER (PARTITION BY season, adv_value_over_replacement IS NULL ORDER BY adv_value_over_replacement) END AS rv,
  count(adv_value_over_replacement) OVER (PARTITION BY season) AS nv
  FROM q)
SELECT player_name, season,
  CASE WHEN rp IS NULL THEN NULL WHEN np = 1 THEN 0.0 ELSE (rp - 1)::DOUBLE / (np - 1) END AS points_pct,
  CASE WHEN rw IS NULL THEN NULL WHEN nw = 1 THEN 0.0 ELSE (rw - 1)::DOUBLE / (nw - 1) END AS ws_pct,
  CASE WHEN rv IS NULL THEN NULL WHEN nv = 1 THEN 0.0 ELSE (rv - 1)::DOUBLE / (nv - 1) END AS vorp_pct
FROM r

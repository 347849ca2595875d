-- Sustained improvers: VORP rising across three consecutive season years.
WITH pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) AS rn
    FROM player_merged_stats s) WHERE rn = 1),
y AS (
  SELECT player_name, season, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS yr, CAST(adv_value_over_replacement AS DOUBLE) AS v
  FROM pr
  QUALIFY row_number() OVER (PARTITION BY player_name, yr
    ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) = 1)
SELECT c.player_name, c.season, a.v AS vorp_1, b.v AS vorp_2, c.v AS vorp_3
FROM y c JOIN y b ON b.player_name = c.player_name AND b.yr = c.yr - 1
JOIN y a ON a.player_name = c.player_name AND a.yr = c.yr - 2
WHERE a.v < b.v AND b.v < c.v

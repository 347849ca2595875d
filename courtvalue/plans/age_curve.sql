-- Age curve: mean production by age over player seasons.
WITH pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) AS rn
    FROM player_merged_stats s) WHERE rn = 1)
SELECT age, count(*) AS players, CAST(CASE WHEN CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1000 + abs(CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 1000 AS avg_ppg, CAST(CASE WHEN CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1000 + abs(CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 1000 AS avg_vorp,
  CAST(CASE WHEN CAST(CAST(count(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1000 + abs(CAST(CAST(count(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 1000 AS avg_ws
FROM pr WHERE age IS NOT NULL GROUP BY age

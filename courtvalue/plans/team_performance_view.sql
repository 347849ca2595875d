-- Team performance view: production by season and team over all stats rows.
SELECT season, team, count(DISTINCT player_name) AS roster_count,
  CAST(CASE WHEN CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS avg_ppg, CAST(CASE WHEN CAST(CAST(count(adv_player_efficiency_rating) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(adv_player_efficiency_rating) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(adv_player_efficiency_rating) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(adv_player_efficiency_rating) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(count(adv_player_efficiency_rating) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(adv_player_efficiency_rating) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS avg_per,
  CAST(round(sum(adv_win_shares), 2) AS DOUBLE) AS total_ws,
  CAST(round(sum(adv_value_over_replacement), 2) AS DOUBLE) AS total_vorp,
  CAST(sum(total_points) AS BIGINT) AS total_points
FROM player_merged_stats GROUP BY season, team

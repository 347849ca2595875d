-- Missing salaries: player seasons in stats with no salary row at all.
SELECT player_name, season,
  CAST(sum(CASE WHEN NOT regexp_matches(team, '^[0-9]+TM$') THEN games_played END) AS BIGINT) AS games,
  CAST(round(sum(CASE WHEN NOT regexp_matches(team, '^[0-9]+TM$') THEN pg_minutes_played * games_played END), 1) AS DOUBLE) AS minutes
FROM player_merged_stats s
WHERE NOT EXISTS (SELECT 1 FROM player_salaries p WHERE p.player_name = s.player_name AND p.season = s.season)
GROUP BY player_name, season

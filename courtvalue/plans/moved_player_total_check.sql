-- Season-total rows against the sum of the player's team rows.
WITH parts AS (SELECT player_name, season, count(*) FILTER (WHERE NOT regexp_matches(team, '^[0-9]+TM$')) AS team_rows,
    sum(games_played) FILTER (WHERE NOT regexp_matches(team, '^[0-9]+TM$')) AS g, sum(total_points) FILTER (WHERE NOT regexp_matches(team, '^[0-9]+TM$')) AS p
  FROM player_merged_stats GROUP BY player_name, season)
SELECT s.stat_id, s.player_name, s.season, s.team, coalesce(parts.team_rows, 0) AS team_rows,
  CAST(s.games_played - parts.g AS BIGINT) AS games_gap, CAST(s.total_points - parts.p AS BIGINT) AS points_gap,
  CASE WHEN parts.team_rows = CAST(regexp_extract(s.team, '^([0-9]+)TM$', 1) AS BIGINT)
        AND s.games_played - parts.g = 0 AND s.total_points - parts.p = 0 THEN 1 ELSE 0 END AS ok
FROM player_merged_stats s LEFT JOIN parts ON parts.player_name = s.player_name AND parts.season = s.season
WHERE regexp_matches(s.team, '^[0-9]+TM$')

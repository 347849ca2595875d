-- Player team history: path of distinct (season, team) stints in order.
WITH st AS (SELECT DISTINCT player_name, season, team FROM player_merged_stats WHERE NOT regexp_matches(team, '^[0-9]+TM$')),
o AS (SELECT *, lag(team) OVER (PARTITION BY player_name ORDER BY season, team) AS prev_team FROM st)
SELECT player_name, string_agg(season || ':' || team, ';' ORDER BY season, team) AS path,
  count(DISTINCT team) AS n_teams,
  CAST(count(*) FILTER (WHERE prev_team IS NOT NULL AND prev_team <> team) AS BIGINT) AS n_moves
FROM o GROUP BY player_name

-- Traded players: player seasons on more than one real team.
WITH t AS (SELECT player_name, season,
    list_sort(list_distinct(list(team) FILTER (WHERE NOT regexp_matches(team, '^[0-9]+TM$')))) AS teams,
    sum(games_played) FILTER (WHERE NOT regexp_matches(team, '^[0-9]+TM$')) AS games,
    max(CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END) AS has_total
  FROM player_merged_stats GROUP BY player_name, season)
SELECT player_name, season, array_to_string(teams, ',') AS teams, CAST(len(teams) AS INTEGER) AS n_teams,
  CAST(games AS INTEGER) AS games, CAST(has_total AS INTEGER) AS has_total
FROM t WHERE len(teams) > 1

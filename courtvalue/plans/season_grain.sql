-- One row per player and season: the season-total row if any, else most games, then lowest stat_id.
WITH r AS (
  SELECT stat_id, player_name, season, team, games_played,
    row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id) AS rn,
    count(DISTINCT CASE WHEN NOT regexp_matches(team, '^[0-9]+TM$') THEN team END) OVER (PARTITION BY player_name, season) AS teams_count
  FROM player_merged_stats)
SELECT stat_id, player_name, season, team, games_played, teams_count FROM r WHERE rn = 1

-- Distinct names per season and team (exact: every group here is far below 1,000 names).
SELECT season, team, count(DISTINCT player_name) AS players FROM player_merged_stats GROUP BY season, team

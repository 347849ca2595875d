-- Current basic-feed snapshot per player id, season and team: greatest as_of_date, then received_at.
SELECT api_player_id, player_name, season, team, games_played, pg_points, pg_rebounds, pg_assists, total_points,
  as_of_date, received_at, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY api_player_id, season, team ORDER BY as_of_date DESC, received_at DESC) AS rn
  FROM stat_feed_basic)
WHERE rn = 1

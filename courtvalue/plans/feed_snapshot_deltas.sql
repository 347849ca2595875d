-- Change between consecutive snapshots of each stint.
WITH s AS (SELECT DISTINCT ON (api_player_id, season, team, as_of_date) * FROM stat_feed_basic),
o AS (SELECT api_player_id, season, team, as_of_date,
        games_played - lag(games_played) OVER w AS gd, total_points - lag(total_points) OVER w AS pd,
        row_number() OVER w AS n
      FROM s WINDOW w AS (PARTITION BY api_player_id, season, team ORDER BY as_of_date, received_at))
SELECT api_player_id, season, team, as_of_date, CAST(gd AS INTEGER) AS games_delta, CAST(pd AS INTEGER) AS points_delta,
  CASE WHEN coalesce(gd < 0 OR pd < 0, false) THEN 1 ELSE 0 END AS regressed
FROM o WHERE n > 1

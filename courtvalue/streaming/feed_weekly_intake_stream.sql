-- Feed deliveries per season and received week (weeks start Monday 00:00 UTC), with late records.
SELECT season, date_trunc('week', received_at) AS week_start, count(*) AS records,
  count(DISTINCT api_player_id) AS distinct_players,
  count(*) FILTER (WHERE received_at > as_of_date + INTERVAL 7 DAY) AS late_records
FROM stat_feed_basic
GROUP BY season, date_trunc('week', received_at)

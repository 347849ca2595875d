-- Basic feed rows with validity and the sorted names of broken rules.
WITH r AS (SELECT *, list_filter([
    CASE WHEN coalesce(NOT (age BETWEEN 16 AND 45), false) THEN 'age_range' END,
    CASE WHEN coalesce(NOT (games_played BETWEEN 1 AND 82), false) THEN 'games_played_range' END,
    CASE WHEN coalesce(NOT (games_started >= 0 AND games_started <= games_played), false) THEN 'games_started_range' END,
    CASE WHEN coalesce(pg_minutes_played < 0, false) OR coalesce(pg_points < 0, false) OR coalesce(pg_rebounds < 0, false) OR coalesce(pg_assists < 0, false) OR coalesce(pg_steals < 0, false) OR coalesce(pg_blocks < 0, false) OR coalesce(pg_turnovers < 0, false) OR coalesce(pg_personal_fouls < 0, false) OR coalesce(pg_field_goal_pct < 0, false) OR coalesce(pg_three_point_pct < 0, false) OR coalesce(pg_free_throw_pct < 0, false) OR coalesce(pg_three_pointers < 0, false) OR coalesce(pg_three_point_attempts < 0, false) THEN 'negative_per_game' END,
    CASE WHEN NOT coalesce(regexp_matches(season, '^[0-9]{4}-[0-9]{2}$')
         AND TRY_CAST(substring(season, 6, 2) AS INTEGER) = (TRY_CAST(substring(season, 1, 4) AS INTEGER) + 1) % 100, false)
         THEN 'season_format' END,
    CASE WHEN coalesce(NOT (pg_field_goal_pct BETWEEN 0 AND 1), false) OR coalesce(NOT (pg_three_point_pct BETWEEN 0 AND 1), false) OR coalesce(NOT (pg_free_throw_pct BETWEEN 0 AND 1), false) THEN 'shooting_pct_range' END,
    CASE WHEN coalesce(NOT (abs(total_points - round(pg_points * games_played)) <= 2
         OR abs(total_points - round(pg_points * games_played)) <= 0.01 * round(pg_points * games_played)), false)
         THEN 'total_points_mismatch' END], lambda x: x IS NOT NULL) AS failed
  FROM stat_feed_basic)
SELECT api_player_id, season, team, as_of_date, received_at, CASE WHEN len(failed) = 0 THEN 1 ELSE 0 END AS valid,
  array_to_string(failed, ',') AS reasons
FROM r

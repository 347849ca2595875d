-- Keys seen more than once in the stats and salary tables.
SELECT 'player_merged_stats' AS table_name, concat_ws('|', player_name, season, team) AS key_text, count(*) AS rows,
  CASE WHEN count(DISTINCT (position, age, games_played, games_started, games_started_percentage, awards, pg_minutes_played, pg_points, pg_rebounds, pg_assists, pg_steals, pg_blocks, pg_turnovers, pg_personal_fouls, pg_field_goal_pct, pg_three_point_pct, pg_free_throw_pct, pg_effective_fg_pct, pg_three_pointers, pg_three_point_attempts, total_points, total_rebounds, total_assists, total_steals, total_blocks, adv_player_efficiency_rating, adv_true_shooting_pct, adv_usage_pct, adv_offensive_rebound_pct, adv_defensive_rebound_pct, adv_total_rebound_pct, adv_assist_pct, adv_steal_pct, adv_block_pct, adv_turnover_pct, adv_offensive_win_shares, adv_defensive_win_shares, adv_win_shares, adv_win_shares_per_48, adv_offensive_box_plus_minus, adv_defensive_box_plus_minus, adv_box_plus_minus, adv_value_over_replacement)) = 1 THEN 1 ELSE 0 END AS identical
FROM player_merged_stats GROUP BY player_name, season, team HAVING count(*) > 1
UNION ALL
SELECT 'player_salaries', concat_ws('|', player_name, season), count(*),
  CASE WHEN count(DISTINCT (salary, salary_formatted, salary_rank)) = 1 THEN 1 ELSE 0 END
FROM player_salaries GROUP BY player_name, season HAVING count(*) > 1

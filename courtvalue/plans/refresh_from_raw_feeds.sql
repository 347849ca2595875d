-- Value for money of the stats and salaries that the raw feeds give.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY api_player_id, season, team ORDER BY as_of_date DESC, received_at DESC) AS rn
    FROM stat_feed_basic) WHERE rn = 1),
moves AS (SELECT api_player_id, season, count(DISTINCT team) AS n FROM stat_feed_basic WHERE team <> 'TOT' GROUP BY ALL),
basic AS (SELECT l.* REPLACE (CASE WHEN l.team = 'TOT' THEN coalesce(n, 0) || 'TM' ELSE l.team END AS team)
  FROM latest l LEFT JOIN moves m ON m.api_player_id = l.api_player_id AND m.season = l.season),
advanced AS (
  SELECT player_name, season, team, arg_max(adv_win_shares, scraped_at) AS ws, arg_max(adv_value_over_replacement, scraped_at) AS vorp FROM (
    SELECT *, rank() OVER (PARTITION BY player_name, season, team ORDER BY scraped_at DESC) AS r FROM stat_feed_advanced) WHERE r = 1 GROUP BY ALL),
stats AS (SELECT b.player_name, b.season, b.team, b.games_played, CAST(a.ws AS DECIMAL(9, 3)) AS ws, CAST(a.vorp AS DECIMAL(9, 3)) AS vorp
  FROM basic b LEFT JOIN advanced a ON a.player_name = b.player_name AND a.season = b.season AND a.team = b.team
  WHERE b.games_played >= 20 AND regexp_matches(b.season, '^[0-9]{4}-[0-9]{2}$') AND coalesce(b.games_started <= b.games_played, true)
    AND least(b.games_played, b.games_started, b.total_points, b.total_rebounds, b.total_assists) >= 0
    AND coalesce(greatest(b.pg_field_goal_pct, b.pg_three_point_pct, b.pg_free_throw_pct) <= 1, true)
    AND coalesce(least(b.pg_field_goal_pct, b.pg_three_point_pct, b.pg_free_throw_pct) >= 0, true)),
scraped AS (SELECT trim(player_name_raw) AS player_name, scraped_at, replace(replace(salary_raw, ' ', ''), ',', '') AS pay, CASE
    WHEN regexp_matches(season_raw, '^[0-9]{4}$') THEN (CAST(season_raw AS INTEGER) - 1) || '-' || substring(season_raw, 3, 2)
    ELSE replace(season_raw, '/', '-') END AS season FROM salary_scrape_raw),
paid AS (SELECT player_name, season, CASE WHEN pay LIKE '%M' THEN CAST(CAST(trim(pay, '$M') AS DECIMAL(18, 6)) * 1000000 AS BIGINT)
    ELSE TRY_CAST(ltrim(pay, '$') AS BIGINT) END AS salary
  FROM (SELECT *, row_number() OVER (PARTITION BY player_name, season ORDER BY scraped_at DESC) AS rn FROM scraped) WHERE rn = 1),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY salary DESC) AS INTEGER) AS salary_rank FROM paid WHERE salary IS NOT NULL)
SELECT s.player_name, s.season, s.team, s.games_played, r.salary, r.salary_rank, CAST(ws AS DOUBLE) AS WS, CAST(vorp AS DOUBLE) AS VORP,
  CASE WHEN vorp > 0 AND salary > 0
    THEN CAST((2 * CAST(vorp * 1000 AS HUGEINT) * 10000000 + salary) // (2 * CAST(salary AS HUGEINT)) AS DOUBLE) / 100 END AS value_score,
  CASE WHEN salary_rank <= 50 AND vorp >= 4 THEN 'Star - Excellent Value'
       WHEN salary_rank <= 50 AND vorp >= 2 THEN 'Star - Fair Value'
       WHEN salary_rank <= 50 AND vorp < 2 THEN 'Star - Overpaid'
       WHEN vorp >= 4 THEN 'Hidden Gem'
       WHEN vorp >= 2 THEN 'Good Value'
       WHEN vorp >= 0 THEN 'Fair Value'
       ELSE 'Below Average' END AS value_category
FROM stats s JOIN ranked r ON r.player_name = s.player_name AND r.season = s.season

-- Roster construction: shares of a team's pay, minutes and win shares held by its three leaders.
WITH d AS (SELECT season, team, player_name, games_played, pg_minutes_played AS m, adv_win_shares AS w, max(age) AS age
      FROM player_merged_stats WHERE NOT regexp_matches(team, '^[0-9]+TM$') GROUP BY ALL),
s AS (SELECT player_name, season, max(salary) AS salary FROM player_salaries GROUP BY ALL),
m AS (SELECT season, team, player_name, max(age) AS age, sum(coalesce(m, 0) * games_played) AS minutes, sum(coalesce(w, 0)) AS ws FROM d GROUP BY ALL),
r AS (SELECT m.*, salary,
      row_number() OVER (PARTITION BY season, team ORDER BY salary DESC NULLS LAST) AS by_pay,
      row_number() OVER (PARTITION BY season, team ORDER BY minutes DESC) AS by_minutes,
      row_number() OVER (PARTITION BY season, team ORDER BY ws DESC) AS by_ws
      FROM m LEFT JOIN s USING (player_name, season))
SELECT season, team, count(*) AS roster_size, sum(salary)::BIGINT AS payroll, round(sum(ws), 2)::DOUBLE AS total_ws,
  CASE WHEN sum(minutes) FILTER (age IS NOT NULL) > 0 THEN round((sum(age * minutes) / sum(minutes) FILTER (age IS NOT NULL))::DOUBLE, 2) END AS avg_age,
  CASE WHEN sum(salary) > 0 THEN round(100 * sum(salary) FILTER (by_pay <= 3) / sum(salary), 2) END AS top3_pay_pct,
  CASE WHEN sum(minutes) > 0 THEN round((100 * sum(minutes) FILTER (by_minutes <= 3) / sum(minutes))::DOUBLE, 2) END AS top3_minutes_pct,
  CASE WHEN sum(ws) > 0 THEN round((100 * sum(ws) FILTER (by_ws <= 3) / sum(ws))::DOUBLE, 2) END AS top3_ws_pct
FROM r GROUP BY season, team

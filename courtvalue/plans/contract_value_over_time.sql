-- Running pay of each player against the win shares and VORP so far.
WITH s AS (
  SELECT * REPLACE (regexp_replace(season, '^([0-9]{4})-[0-9]{2}([0-9]{2})$', '\1-\2') AS season) FROM player_merged_stats),
p AS (
  SELECT player_name, season, adv_win_shares AS w, adv_value_over_replacement AS v FROM s
  QUALIFY row_number() OVER (PARTITION BY player_name, season
    ORDER BY regexp_matches(team, '^[0-9]+TM$') DESC, games_played DESC, stat_id) = 1),
y AS (
  SELECT player_name, regexp_replace(season, '^([0-9]{4})-[0-9]{2}([0-9]{2})$', '\1-\2') AS season, max(salary) AS salary
  FROM player_salaries WHERE player_name IN (SELECT player_name FROM s) GROUP BY ALL),
c AS (
  SELECT player_name, season, salary, coalesce(sum(salary) OVER o, 0) AS cs, coalesce(sum(w) OVER o, 0) AS cw, coalesce(sum(v) OVER o, 0) AS cv
  FROM p FULL JOIN y USING (player_name, season) WINDOW o AS (PARTITION BY player_name ORDER BY season))
SELECT player_name, season, salary, CAST(cs AS BIGINT) AS cum_salary,
  CAST(round(cw, 2) AS DOUBLE) AS cum_ws, CAST(round(cv, 2) AS DOUBLE) AS cum_vorp,
  CASE WHEN cs > 0 AND cw > 0 THEN CAST((2000 * cs + CAST(cw * 1000 AS HUGEINT)) // (2 * CAST(cw * 1000 AS HUGEINT)) AS BIGINT) END AS salary_per_ws,
  CASE WHEN cs > 0 AND cv > 0 THEN CAST((2000 * cs + CAST(cv * 1000 AS HUGEINT)) // (2 * CAST(cv * 1000 AS HUGEINT)) AS BIGINT) END AS salary_per_vorp
FROM c

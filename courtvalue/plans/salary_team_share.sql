-- Salary team share: each salaried real-team row's share of the team payroll.
WITH j AS (
  SELECT s.stat_id, p.salary_id, s.team, s.season, s.player_name, p.salary
  FROM player_merged_stats s JOIN player_salaries p ON p.player_name = s.player_name AND p.season = s.season
  WHERE NOT regexp_matches(s.team, '^[0-9]+TM$') AND p.salary IS NOT NULL)
SELECT stat_id, salary_id, team, season, player_name, salary,
  CAST(CASE WHEN CAST(CAST(sum(salary) OVER (PARTITION BY team, season) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(salary * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(sum(salary) OVER (PARTITION BY team, season) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(salary * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(sum(salary) OVER (PARTITION BY team, season) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(sum(salary) OVER (PARTITION BY team, season) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS share
FROM j

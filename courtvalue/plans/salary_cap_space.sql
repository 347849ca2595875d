-- Payroll of each real team against a cap of 140 million dollars.
WITH p AS (
  SELECT s.season, s.team, CAST(sum(y.salary) AS BIGINT) AS payroll
  FROM player_merged_stats s LEFT JOIN player_salaries y USING (player_name, season)
  WHERE NOT regexp_matches(s.team, '^[0-9]+TM$') GROUP BY ALL)
SELECT season, team, payroll, CAST(140000000 AS BIGINT) AS cap,
  CASE WHEN payroll < 140000000 THEN 140000000 - payroll WHEN payroll IS NOT NULL THEN 0 END AS room,
  CASE WHEN payroll > 140000000 THEN payroll - 140000000 WHEN payroll IS NOT NULL THEN 0 END AS overage
FROM p

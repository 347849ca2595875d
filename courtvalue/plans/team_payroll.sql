-- Team payroll: roster size and payroll by season and real team.
SELECT s.season, s.team, count(DISTINCT s.player_name) AS roster_count, CAST(sum(p.salary) AS BIGINT) AS total_payroll,
  CAST(CASE WHEN CAST(CAST(count(p.salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(p.salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(p.salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(p.salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1 + abs(CAST(CAST(count(p.salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(p.salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS BIGINT) AS avg_salary, max(p.salary) AS max_salary, min(p.salary) AS min_salary
FROM player_merged_stats s LEFT JOIN player_salaries p ON p.player_name = s.player_name AND p.season = s.season
WHERE NOT regexp_matches(s.team, '^[0-9]+TM$')
GROUP BY s.season, s.team

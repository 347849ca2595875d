-- Salary outliers: more than three median absolute deviations from the median salary.
WITH pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) AS rn
    FROM player_merged_stats s) WHERE rn = 1),
bs AS (
  SELECT player_name, season, salary, salary_rank FROM (
    SELECT p.*, row_number() OVER (PARTITION BY player_name, season ORDER BY salary DESC, salary_id ASC) AS rn
    FROM player_salaries p WHERE salary IS NOT NULL) WHERE rn = 1),
prs AS (SELECT pr.*, bs.salary, bs.salary_rank FROM pr LEFT JOIN bs ON bs.player_name = pr.player_name AND bs.season = pr.season),
r AS (SELECT * FROM prs WHERE salary > 0 AND position IS NOT NULL),
m AS (SELECT season, position, CAST(quantile_cont(salary, 0.5) AS DECIMAL(38, 4)) AS m FROM r GROUP BY season, position),
d AS (SELECT r.*, m.m, abs(CAST(r.salary AS DECIMAL(38, 4)) - m.m) AS dev FROM r JOIN m USING (season, position)),
a AS (SELECT season, position, CAST(quantile_cont(dev, 0.5) AS DECIMAL(38, 4)) AS a FROM d GROUP BY season, position)
SELECT d.player_name, d.season, d.position, CASE WHEN d.salary > d.m THEN 'high' ELSE 'low' END AS direction, d.salary,
  CAST(CASE WHEN CAST(CAST(a.a AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(d.salary - d.m AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(a.a AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(d.salary - d.m AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(a.a AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(a.a AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS score
FROM d JOIN a USING (season, position)
WHERE a.a > 0 AND d.dev > 3 * a.a

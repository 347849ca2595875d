-- Salary band value: VORP per million dollars by season and salary band.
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
b AS (SELECT *, CASE WHEN salary >= 25000000 THEN '25M+' WHEN salary >= 18000000 THEN '18-25M'
        WHEN salary >= 12000000 THEN '12-18M' WHEN salary >= 5000000 THEN '5-12M' ELSE '<5M' END AS band
      FROM prs WHERE salary > 0)
SELECT season, band, count(*) AS players, CAST(sum(adv_value_over_replacement) AS DOUBLE) AS vorp_total,
  CAST(CASE WHEN CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(adv_value_over_replacement) * 1000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(adv_value_over_replacement) * 1000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1000 + abs(CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 1000 AS vorp_per_million
FROM b GROUP BY season, band

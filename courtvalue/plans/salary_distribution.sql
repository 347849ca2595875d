-- Salary distribution: players and payroll share per season and five-million band.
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
b AS (SELECT season, CAST(floor(salary / 5000000) * 5000000 AS BIGINT) AS band_start, count(*) AS players,
        CAST(sum(salary) AS BIGINT) AS payroll FROM prs WHERE salary IS NOT NULL GROUP BY 1, 2)
SELECT season, band_start, players, payroll,
  CAST(CASE WHEN CAST(CAST(sum(payroll) OVER (PARTITION BY season) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(payroll * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(sum(payroll) OVER (PARTITION BY season) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(payroll * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(sum(payroll) OVER (PARTITION BY season) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(sum(payroll) OVER (PARTITION BY season) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS payroll_share
FROM b

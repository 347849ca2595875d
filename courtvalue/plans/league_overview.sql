-- League overview: cube over season, position and salary tier.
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
t AS (SELECT *, CASE WHEN salary_rank <= 10 THEN 'Top 10 (Supermax)' WHEN salary_rank <= 30 THEN 'Top 30 (Max)'
       WHEN salary_rank <= 50 THEN 'Top 50' WHEN salary_rank <= 100 THEN 'Top 100'
       WHEN salary_rank <= 200 THEN 'Top 200' ELSE 'Other' END AS salary_tier FROM prs)
SELECT season, position, salary_tier, CAST(grouping(season, position, salary_tier) AS INTEGER) AS grouping_level,
  count(*) AS players, CAST(sum(salary) AS BIGINT) AS payroll, CAST(CASE WHEN CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(pg_points) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS avg_ppg,
  CAST(CASE WHEN CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(count(adv_value_over_replacement) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS avg_vorp
FROM t GROUP BY CUBE (season, position, salary_tier)

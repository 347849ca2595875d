-- Position value trend: VORP per million dollars by position and season, and change.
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
g AS (SELECT position, season, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS yr,
        CAST(CASE WHEN CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(adv_value_over_replacement) * 1000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(adv_value_over_replacement) * 1000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1000 + abs(CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 1000 AS vorp_per_million
      FROM prs WHERE salary > 0 AND position IS NOT NULL GROUP BY position, season),
p AS (SELECT position, yr, arg_max(vorp_per_million, (regexp_matches(season, '^[0-9]{4}-[0-9]{2}$'), season)) AS v FROM g GROUP BY position, yr)
SELECT g.position, g.season, g.vorp_per_million, g.vorp_per_million - p.v AS change
FROM g LEFT JOIN p ON p.position = g.position AND p.yr + 1 = g.yr

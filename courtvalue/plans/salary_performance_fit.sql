-- Salary performance fit: least squares of points, win shares and VORP on salary in millions.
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
l AS (SELECT season, salary / 1e6 AS x, 'points' AS metric, CAST(pg_points AS DOUBLE) AS y FROM prs WHERE salary IS NOT NULL
      UNION ALL SELECT season, salary / 1e6, 'ws', CAST(adv_win_shares AS DOUBLE) FROM prs WHERE salary IS NOT NULL
      UNION ALL SELECT season, salary / 1e6, 'vorp', CAST(adv_value_over_replacement AS DOUBLE) FROM prs WHERE salary IS NOT NULL),
f AS (SELECT season, metric, count(*) AS n, covar_pop(y, x) AS c, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my
      FROM l WHERE y IS NOT NULL GROUP BY season, metric)
SELECT season, metric, n,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS r,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (c / sqrt(vx * vy)) * (c / sqrt(vx * vy)) END AS r2,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN my - (c / vx) * mx END AS intercept
FROM f

-- Value z-score within season and position.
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
v AS (SELECT player_name, season, position, CAST(adv_value_over_replacement AS DOUBLE) * 1e8 / salary AS value_score
      FROM prs WHERE salary > 0 AND adv_value_over_replacement > 0)
SELECT player_name, season, position, value_score,
  CASE WHEN position IS NOT NULL AND stddev_pop(value_score) OVER w > 0
       THEN (value_score - avg(value_score) OVER w) / stddev_pop(value_score) OVER w END AS z
FROM v WINDOW w AS (PARTITION BY season, position)

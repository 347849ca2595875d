-- Player career summary over player seasons with the highest salary of each season.
WITH pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY player_name, season
      ORDER BY CASE WHEN regexp_matches(team, '^[0-9]+TM$') THEN 1 ELSE 0 END DESC, games_played DESC, stat_id ASC) AS rn
    FROM player_merged_stats s) WHERE rn = 1),
bs AS (
  SELECT player_name, season, salary, salary_rank FROM (
    SELECT p.*, row_number() OVER (PARTITION BY player_name, season ORDER BY salary DESC, salary_id ASC) AS rn
    FROM player_salaries p WHERE salary IS NOT NULL) WHERE rn = 1),
prs AS (SELECT pr.*, bs.salary, bs.salary_rank FROM pr LEFT JOIN bs ON bs.player_name = pr.player_name AND bs.season = pr.season)
SELECT player_name, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons,
  CAST(sum(games_played) AS BIGINT) AS games, CAST(sum(salary) AS BIGINT) AS earned,
  CASE WHEN sum(adv_win_shares) > 0 THEN CAST(CASE WHEN CAST(CAST(sum(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(sum(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(sum(salary) AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1 + abs(CAST(CAST(sum(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(sum(adv_win_shares) AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS BIGINT) END AS cost_per_ws,
  CAST(round(sum(adv_win_shares), 2) AS DOUBLE) AS ws, CAST(round(sum(adv_value_over_replacement), 2) AS DOUBLE) AS vorp
FROM prs GROUP BY player_name

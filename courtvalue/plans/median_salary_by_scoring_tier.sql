-- Median salary per season and scoring tier.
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
t AS (SELECT season, salary, CASE WHEN pg_points >= 25 THEN 'Elite Scorer (25+ PPG)' WHEN pg_points >= 20 THEN 'All-Star (20-25 PPG)'
       WHEN pg_points >= 15 THEN 'Starter (15-20 PPG)' WHEN pg_points >= 10 THEN 'Role Player (10-15 PPG)'
       ELSE 'Bench Player (<10 PPG)' END AS scoring_tier FROM prs WHERE salary IS NOT NULL)
SELECT season, scoring_tier, count(*) AS players,
  CAST(round(CAST(quantile_cont(salary, 0.5) AS DECIMAL(38, 1)), 0) AS BIGINT) AS median_salary
FROM t GROUP BY season, scoring_tier

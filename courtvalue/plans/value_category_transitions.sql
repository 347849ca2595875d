-- Value category transitions between consecutive season years.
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
vr AS (SELECT *, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS yr,
  CASE WHEN salary_rank <= 50 AND adv_value_over_replacement >= 4 THEN 'Star - Excellent Value'
       WHEN salary_rank <= 50 AND adv_value_over_replacement >= 2 THEN 'Star - Fair Value'
       WHEN salary_rank <= 50 AND adv_value_over_replacement < 2 THEN 'Star - Overpaid'
       WHEN salary_rank > 50 AND adv_value_over_replacement >= 4 THEN 'Hidden Gem'
       WHEN salary_rank > 50 AND adv_value_over_replacement >= 2 THEN 'Good Value'
       WHEN salary_rank > 50 AND adv_value_over_replacement >= 0 THEN 'Fair Value'
       ELSE 'Below Average' END AS value_category
  FROM prs WHERE games_played >= 20 AND salary IS NOT NULL)
SELECT b.season, a.value_category AS from_category, b.value_category AS to_category, count(DISTINCT b.player_name) AS players
FROM vr a JOIN vr b ON b.player_name = a.player_name AND b.yr = a.yr + 1
GROUP BY b.season, a.value_category, b.value_category

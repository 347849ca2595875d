-- Trade targets: top ten players per season and front-office action.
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
  FROM prs WHERE games_played >= 20 AND salary IS NOT NULL),
rose AS (SELECT DISTINCT v.player_name, v.season FROM vr v JOIN pr p ON p.player_name = v.player_name
         AND TRY_CAST(substring(p.season, 1, 4) AS INTEGER) + 1 = v.yr
         WHERE v.adv_value_over_replacement - p.adv_value_over_replacement > 1),
a AS (SELECT v.season, CASE WHEN value_category = 'Star - Overpaid' THEN 'trade_away'
        WHEN value_category IN ('Hidden Gem', 'Good Value') THEN 'sign'
        WHEN value_category = 'Star - Excellent Value' THEN 'pursue'
        WHEN rose.player_name IS NOT NULL THEN 'watch' END AS action,
        v.player_name, v.salary, CAST(v.adv_value_over_replacement AS DOUBLE) * 1e8 / nullif(v.salary, 0) AS value_score
      FROM vr v LEFT JOIN rose ON rose.player_name = v.player_name AND rose.season = v.season),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY season, action ORDER BY
        CASE WHEN action = 'trade_away' THEN salary END DESC NULLS LAST,
        CASE WHEN action <> 'trade_away' THEN value_score END DESC NULLS LAST, player_name) AS INTEGER) AS rn
      FROM a WHERE action IS NOT NULL)
SELECT * FROM n WHERE rn <= 10

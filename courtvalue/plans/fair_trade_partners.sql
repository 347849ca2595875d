-- For each player the five fairest trades: other teams, nearly equal pay, closest VORP.
WITH s AS (SELECT * REPLACE (regexp_replace(season, '^(\d{4}-)\d\d(\d\d)$', '\1\2') AS season), regexp_matches(team, '^[0-9]+TM$') AS total FROM player_merged_stats),
r AS (SELECT *, row_number() OVER (PARTITION BY player_name, season ORDER BY total DESC, games_played DESC, stat_id) AS n,
  row_number() OVER (PARTITION BY player_name, season, total ORDER BY games_played DESC, stat_id) AS m FROM s),
pay AS (SELECT player_name, regexp_replace(season, '^(\d{4}-)\d\d(\d\d)$', '\1\2') AS season, max(salary) AS salary FROM player_salaries GROUP BY 1, 2),
p AS (SELECT a.player_name, a.season, t.team, a.adv_value_over_replacement AS vorp, pay.salary FROM r a
  JOIN r t ON t.player_name = a.player_name AND t.season = a.season AND t.m = 1 AND NOT t.total
  JOIN pay ON pay.player_name = a.player_name AND pay.season = a.season
  WHERE a.n = 1 AND vorp IS NOT NULL AND salary > 0)
SELECT a.player_name, a.season, CAST(row_number() OVER (PARTITION BY a.player_name, a.season
    ORDER BY abs(b.vorp - a.vorp), abs(b.salary - a.salary), b.player_name) AS INTEGER) AS rn,
  a.team, b.player_name AS partner, b.team AS partner_team, b.salary - a.salary AS salary_diff, CAST(b.vorp - a.vorp AS DOUBLE) AS vorp_diff
FROM p a JOIN p b ON b.season = a.season AND b.team <> a.team AND 10 * least(a.salary, b.salary) >= 9 * greatest(a.salary, b.salary)
QUALIFY rn <= 5

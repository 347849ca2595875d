-- Salary coverage: players with a known salary, by season and overall.
WITH players AS (SELECT DISTINCT player_name, season FROM player_merged_stats),
paid AS (SELECT DISTINCT player_name, season FROM player_salaries WHERE salary IS NOT NULL),
marked AS (SELECT p.season, CASE WHEN q.player_name IS NOT NULL THEN 1 END AS paid
           FROM players p LEFT JOIN paid q ON q.player_name = p.player_name AND q.season = p.season),
rolled AS (SELECT season, count(*) AS players, count(paid) AS salaried FROM marked GROUP BY ROLLUP (season))
SELECT season, players, salaried, CAST(CASE WHEN CAST(CAST(players AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(salaried * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(players AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(salaried * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(players AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(players AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS pct FROM rolled

-- Salary Gini per season and real team, from all ordered pairs.
WITH j AS (
  SELECT s.season, s.team, p.salary
  FROM player_merged_stats s LEFT JOIN player_salaries p ON p.player_name = s.player_name AND p.season = s.season
  WHERE NOT regexp_matches(s.team, '^[0-9]+TM$')),
teams AS (SELECT DISTINCT season, team FROM j),
paid AS (SELECT *, row_number() OVER () AS id FROM j WHERE salary IS NOT NULL),
pairs AS (SELECT a.season, a.team, sum(abs(a.salary - b.salary)) AS d FROM paid a JOIN paid b ON a.season = b.season AND a.team = b.team GROUP BY a.season, a.team),
agg AS (SELECT season, team, count(*) AS n, sum(salary) AS total FROM paid GROUP BY season, team)
SELECT t.season, t.team, coalesce(agg.n, 0) AS n,
  CASE WHEN agg.total <> 0 THEN CAST(CASE WHEN CAST(CAST(2 * agg.n * agg.total AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(pairs.d AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(2 * agg.n * agg.total AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(pairs.d AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 10000 + abs(CAST(CAST(2 * agg.n * agg.total AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(2 * agg.n * agg.total AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 10000 END AS gini
FROM teams t LEFT JOIN agg ON agg.season = t.season AND agg.team = t.team
LEFT JOIN pairs ON pairs.season = t.season AND pairs.team = t.team

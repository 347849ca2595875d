-- League salary growth: players, total, median and growth per season.
WITH s AS (SELECT season, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS yr, count(*) AS players, CAST(sum(salary) AS BIGINT) AS total,
             CAST(round(CAST(quantile_cont(salary, 0.5) AS DECIMAL(38, 1)), 0) AS BIGINT) AS median
           FROM player_salaries WHERE salary IS NOT NULL GROUP BY season)
SELECT a.season, a.players, a.total, a.median,
  CAST(CASE WHEN CAST(CAST(b.total AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST((a.total - b.total) * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(b.total AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST((a.total - b.total) * 100 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(b.total AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(b.total AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 AS growth_pct
FROM s a LEFT JOIN s b ON b.yr + 1 = a.yr

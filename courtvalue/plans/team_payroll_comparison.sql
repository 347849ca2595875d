-- Team payroll comparison: real teams ranked by payroll, win shares and cost per win share.
WITH tf AS (
  SELECT s.season, s.team, CAST(sum(p.salary) AS BIGINT) AS payroll, sum(s.adv_win_shares) AS ws
  FROM player_merged_stats s LEFT JOIN player_salaries p ON p.player_name = s.player_name AND p.season = s.season
  WHERE NOT regexp_matches(s.team, '^[0-9]+TM$')
  GROUP BY s.season, s.team),
c AS (SELECT *, CASE WHEN ws > 0 THEN CAST(CASE WHEN CAST(CAST(ws AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(payroll AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(ws AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(payroll AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1 + abs(CAST(CAST(ws AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(ws AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS BIGINT) END AS cost_per_ws FROM tf)
SELECT season, team, payroll, CAST(ws AS DOUBLE) AS ws, cost_per_ws,
  CAST(rank() OVER (PARTITION BY season ORDER BY payroll DESC NULLS LAST) AS INTEGER) AS payroll_rank,
  CAST(rank() OVER (PARTITION BY season ORDER BY ws DESC NULLS LAST) AS INTEGER) AS ws_rank,
  CAST(rank() OVER (PARTITION BY season ORDER BY cost_per_ws ASC NULLS LAST) AS INTEGER) AS cost_rank
FROM c

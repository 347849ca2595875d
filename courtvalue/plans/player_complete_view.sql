-- Player complete view: every stats row with every salary row and four cost metrics.
SELECT s.stat_id, s.player_name, s.season, s.team, p.salary,
  CASE WHEN (s.pg_points * 1000000) > 0 AND (p.salary) > 0 THEN CAST(CASE WHEN CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(s.pg_points * 1000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(s.pg_points * 1000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 END AS points_per_million,
  CASE WHEN (p.salary) > 0 AND (s.adv_win_shares) > 0 THEN CAST(CASE WHEN CAST(CAST(s.adv_win_shares AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(s.adv_win_shares AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1 + abs(CAST(CAST(s.adv_win_shares AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(s.adv_win_shares AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS BIGINT) END AS salary_per_ws,
  CASE WHEN (p.salary) > 0 AND (s.adv_value_over_replacement) > 0 THEN CAST(CASE WHEN CAST(CAST(s.adv_value_over_replacement AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(s.adv_value_over_replacement AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 1 + abs(CAST(CAST(s.adv_value_over_replacement AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(s.adv_value_over_replacement AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS BIGINT) END AS salary_per_vorp,
  CASE WHEN (s.adv_value_over_replacement * 100000000) > 0 AND (p.salary) > 0 THEN CAST(CASE WHEN CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT) <> 0 THEN (CASE WHEN (CAST(CAST(s.adv_value_over_replacement * 100000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) <> (CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs(CAST(CAST(s.adv_value_over_replacement * 100000000 AS DECIMAL(38,3)) * 1000 AS HUGEINT)) * 100 + abs(CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT))) // (2 * abs(CAST(CAST(p.salary AS DECIMAL(38,3)) * 1000 AS HUGEINT)))) END AS DOUBLE) / 100 END AS value_score
FROM player_merged_stats s LEFT JOIN player_salaries p ON p.player_name = s.player_name AND p.season = s.season

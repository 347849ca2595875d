-- Distinct positions with cleaned code, primary position and hybrid flag.
SELECT position, upper(trim(position)) AS clean,
  CASE WHEN trim(split_part(upper(trim(position)), '-', 1)) IN ('PG', 'SG', 'SF', 'PF', 'C')
       THEN trim(split_part(upper(trim(position)), '-', 1)) END AS "primary",
  CASE WHEN contains(position, '-') THEN 1 ELSE 0 END AS hybrid
FROM (SELECT DISTINCT position FROM player_merged_stats)

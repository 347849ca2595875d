-- Award counts: rows and players per season and award code.
WITH codes AS (
  SELECT DISTINCT stat_id, season, player_name, upper(split_part(trim(a), '-', 1)) AS award
  FROM (SELECT stat_id, season, player_name, unnest(string_split(awards, ',')) AS a FROM player_merged_stats WHERE awards IS NOT NULL))
SELECT season, award, count(*) AS rows, count(DISTINCT player_name) AS players
FROM codes WHERE award <> '' GROUP BY season, award

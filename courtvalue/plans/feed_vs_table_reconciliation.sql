-- Latest basic feed against the stats table.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY api_player_id, season, team ORDER BY as_of_date DESC, received_at DESC) AS rn
    FROM stat_feed_basic f) WHERE rn = 1),
nteams AS (SELECT api_player_id, season, count(DISTINCT team) AS n FROM stat_feed_basic WHERE team <> 'TOT' GROUP BY 1, 2),
snap AS (SELECT l.* REPLACE (CASE WHEN l.team = 'TOT' THEN CAST(coalesce(n.n, 0) AS VARCHAR) || 'TM' ELSE l.team END AS team)
         FROM latest l LEFT JOIN nteams n ON n.api_player_id = l.api_player_id AND n.season = l.season),
f AS (SELECT DISTINCT player_name, season, team, games_played AS g, CAST(pg_points AS DECIMAL(18, 9)) AS p FROM snap),
t AS (SELECT DISTINCT player_name, season, team, games_played AS g, CAST(pg_points AS DECIMAL(18, 9)) AS p
      FROM player_merged_stats WHERE season IN (SELECT season FROM stat_feed_basic)),
a AS (SELECT *, 'feed' AS side FROM f UNION ALL SELECT *, 'table' FROM t),
pairs AS (SELECT a.player_name, a.season, a.team, a.side, a.g, a.p, count(b.side) AS n, count(*) FILTER (WHERE a.g = b.g) AS games,
            count(*) FILTER (WHERE a.g = b.g AND (abs(a.p - b.p) <= 0.05 OR (a.p IS NULL AND b.p IS NULL))) AS points
          FROM a LEFT JOIN a b ON b.player_name = a.player_name AND b.season = a.season AND b.team = a.team AND b.side <> a.side GROUP BY ALL)
SELECT player_name, season, team,
  CASE WHEN min(n) = 0 THEN CASE WHEN min(side) = 'feed' THEN 'missing_in_table' ELSE 'missing_in_feed' END
       WHEN min(games) = 0 THEN 'games_differ' WHEN min(points) = 0 THEN 'points_differ' ELSE 'match' END AS status
FROM pairs GROUP BY player_name, season, team

-- One row per person: name without outer spaces, and year of birth.
WITH r AS (SELECT trim(player_name) AS player_name, TRY_CAST(substring(season, 1, 4) AS INTEGER) - age AS own, regexp_replace(season, '^(\d{4}-)\d\d(\d\d)$', '\1\2') AS season,
    team, games_played, stat_id, regexp_matches(team, '^[0-9]+TM$') AS total, trim(split_part(upper(trim(position)), '-', 1)) AS code FROM player_merged_stats),
o AS (SELECT player_name, min(own) AS only_year FROM r GROUP BY 1 HAVING count(DISTINCT own) = 1),
p AS (SELECT r.*, coalesce(own, only_year) AS birth_year FROM r LEFT JOIN o USING (player_name)),
pos AS (SELECT player_name, birth_year, code, row_number() OVER (PARTITION BY player_name, birth_year ORDER BY sum(games_played) DESC, code) AS n
  FROM p WHERE NOT total AND code IN ('PG', 'SG', 'SF', 'PF', 'C') GROUP BY 1, 2, 3),
seasons AS (SELECT player_name, birth_year, min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS seasons FROM p GROUP BY 1, 2),
t AS (SELECT player_name, birth_year, season, team, row_number() OVER (PARTITION BY player_name, birth_year, season ORDER BY games_played DESC, stat_id) AS n FROM p WHERE NOT total)
SELECT s.player_name, s.birth_year, pos.code AS position, first_season, last_season, seasons, t.team AS last_team
FROM seasons s
LEFT JOIN pos ON pos.n = 1 AND pos.player_name = s.player_name AND pos.birth_year IS NOT DISTINCT FROM s.birth_year
LEFT JOIN t ON t.n = 1 AND t.player_name = s.player_name AND t.birth_year IS NOT DISTINCT FROM s.birth_year AND t.season = s.last_season

-- Pay known when each statistics snapshot arrived: the salary version with the latest start not after it.
WITH r AS (SELECT DISTINCT trim(player_name_raw) AS player_name, CASE
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}-[0-9]{2}$') THEN trim(season_raw)
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}/[0-9]{2}$') THEN replace(trim(season_raw), '/', '-')
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}-[0-9]{4}$') THEN substring(trim(season_raw), 1, 5) || substring(trim(season_raw), 8, 2)
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}$') THEN CAST(CAST(trim(season_raw) AS INTEGER) - 1 AS VARCHAR) || '-' || lpad(CAST(CAST(trim(season_raw) AS INTEGER) % 100 AS VARCHAR), 2, '0')
  END AS season,
             CASE
    WHEN regexp_matches(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?[0-9]{1,3}(,[0-9]{3})*$')
      OR regexp_matches(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?[0-9]+$')
      THEN TRY_CAST(regexp_replace(regexp_replace(trim(salary_raw), '[\s,$]', '', 'g'), '^\$', '') AS BIGINT)
    WHEN regexp_matches(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?[0-9]+(\.[0-9]+)?[Mm]$')
      THEN CAST(round(CAST(regexp_extract(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?([0-9]+(\.[0-9]+)?)[Mm]$', 1) AS DECIMAL(20, 6)) * 1000000, 0) AS BIGINT)
  END AS salary, scraped_at AS valid_from FROM salary_scrape_raw),
o AS (SELECT *, lag(salary) OVER w AS prev, row_number() OVER w AS n FROM r WHERE season IS NOT NULL
      WINDOW w AS (PARTITION BY player_name, season ORDER BY valid_from, salary NULLS FIRST)),
v AS (SELECT * FROM o WHERE n = 1 OR salary IS DISTINCT FROM prev),
snaps AS (SELECT DISTINCT api_player_id, season, team, as_of_date, player_name, received_at, pg_points FROM stat_feed_basic)
SELECT s.api_player_id, s.season, s.team, s.as_of_date, s.player_name, s.received_at, v.salary, v.valid_from AS known_since,
  CASE WHEN s.pg_points > 0 AND v.salary > 0 THEN s.pg_points * 1e6 / v.salary END AS points_per_million
FROM snaps s ASOF LEFT JOIN v ON v.player_name = trim(s.player_name) AND v.season = trim(s.season) AND v.valid_from <= s.received_at

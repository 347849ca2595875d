-- Raw team text resolved to the franchise code valid for the season.
WITH d AS (SELECT DISTINCT team_raw, season_raw FROM salary_scrape_raw),
y AS (SELECT *, TRY_CAST(substring(CASE
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}-[0-9]{2}$') THEN trim(season_raw)
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}/[0-9]{2}$') THEN replace(trim(season_raw), '/', '-')
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}-[0-9]{4}$') THEN substring(trim(season_raw), 1, 5) || substring(trim(season_raw), 8, 2)
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}$') THEN CAST(CAST(trim(season_raw) AS INTEGER) - 1 AS VARCHAR) || '-' || lpad(CAST(CAST(trim(season_raw) AS INTEGER) % 100 AS VARCHAR), 2, '0')
  END, 1, 4) AS INTEGER) AS yr FROM d),
a AS (SELECT DISTINCT lower(trim(alias)) AS alias, team_code, first_season_year, last_season_year
      FROM (SELECT team_code, first_season_year, last_season_year, unnest([team_code, city || ' ' || nickname, nickname]) AS alias FROM franchises)),
m AS (SELECT y.team_raw, y.season_raw, count(DISTINCT a.team_code) AS n, min(a.team_code) AS code
      FROM y JOIN a ON a.alias = lower(trim(y.team_raw))
      WHERE y.yr IS NOT NULL AND (a.first_season_year IS NULL OR a.first_season_year <= y.yr)
        AND (a.last_season_year IS NULL OR a.last_season_year >= y.yr)
      GROUP BY 1, 2)
SELECT d.team_raw, d.season_raw, CASE WHEN m.n = 1 THEN m.code END AS team_code,
  CASE WHEN m.n IS NULL THEN 'unmatched' WHEN m.n > 1 THEN 'ambiguous' ELSE 'ok' END AS status
FROM d LEFT JOIN m ON m.team_raw = d.team_raw AND m.season_raw = d.season_raw

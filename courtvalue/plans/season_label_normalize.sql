-- Canonical season labels for raw season text.
WITH d AS (SELECT DISTINCT season_raw FROM salary_scrape_raw),
c AS (SELECT season_raw, CASE
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}-[0-9]{2}$') THEN trim(season_raw)
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}/[0-9]{2}$') THEN replace(trim(season_raw), '/', '-')
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}-[0-9]{4}$') THEN substring(trim(season_raw), 1, 5) || substring(trim(season_raw), 8, 2)
    WHEN regexp_matches(trim(season_raw), '^[0-9]{4}$') THEN CAST(CAST(trim(season_raw) AS INTEGER) - 1 AS VARCHAR) || '-' || lpad(CAST(CAST(trim(season_raw) AS INTEGER) % 100 AS VARCHAR), 2, '0')
  END AS season FROM d)
SELECT season_raw, season, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS season_year FROM c

-- Parse scraped salary text into dollars, formatted text and a status.
WITH p AS (SELECT page_url, row_position, salary_raw, CASE
    WHEN regexp_matches(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?[0-9]{1,3}(,[0-9]{3})*$')
      OR regexp_matches(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?[0-9]+$')
      THEN TRY_CAST(regexp_replace(regexp_replace(trim(salary_raw), '[\s,$]', '', 'g'), '^\$', '') AS BIGINT)
    WHEN regexp_matches(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?[0-9]+(\.[0-9]+)?[Mm]$')
      THEN CAST(round(CAST(regexp_extract(regexp_replace(trim(salary_raw), '\s', '', 'g'), '^\$?([0-9]+(\.[0-9]+)?)[Mm]$', 1) AS DECIMAL(20, 6)) * 1000000, 0) AS BIGINT)
  END AS salary FROM salary_scrape_raw)
SELECT page_url, row_position, salary_raw, salary, CASE WHEN salary IS NULL THEN '-' ELSE '$' || format('{:,d}', salary) END AS salary_formatted,
  CASE WHEN salary IS NOT NULL THEN 'ok' WHEN trim(salary_raw) IS NULL OR trim(salary_raw) IN ('-', '', 'N/A') THEN 'missing' ELSE 'bad' END AS parse_status
FROM p

-- Roster move balance: players who came from another franchise against those who left for one.
WITH y AS (SELECT *, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS yr FROM player_merged_stats),
r AS (SELECT DISTINCT franchise_id AS f, yr, player_name AS p FROM y JOIN franchises ON team_code = team),
v AS (SELECT player_name AS p, yr, coalesce(adv_value_over_replacement, 0) AS vorp FROM y QUALIFY row_number() OVER (
      PARTITION BY player_name, yr ORDER BY regexp_matches(team, '^[0-9]+TM$') DESC, games_played DESC, stat_id) = 1),
s AS (SELECT player_name AS p, TRY_CAST(substring(season, 1, 4) AS INTEGER) AS yr, max(salary) AS salary FROM player_salaries GROUP BY ALL),
came AS (SELECT f, yr, p FROM r WHERE NOT EXISTS (FROM r o WHERE o.f = r.f AND o.yr = r.yr - 1 AND o.p = r.p)
      AND EXISTS (FROM r o WHERE o.f <> r.f AND o.yr = r.yr - 1 AND o.p = r.p)),
went AS (SELECT f, yr + 1 AS yr, p FROM r WHERE NOT EXISTS (FROM r o WHERE o.f = r.f AND o.yr = r.yr + 1 AND o.p = r.p)
      AND EXISTS (FROM r o WHERE o.f <> r.f AND o.yr = r.yr + 1 AND o.p = r.p)),
a AS (SELECT f, yr, count(*) AS n, sum(vorp) AS vorp, sum(coalesce(salary, 0)) AS pay FROM came JOIN v USING (p, yr) LEFT JOIN s USING (p, yr) GROUP BY ALL),
b AS (SELECT f, yr, count(*) AS n, sum(vorp) AS vorp, sum(coalesce(salary, 0)) AS pay FROM went JOIN v USING (p, yr) LEFT JOIN s USING (p, yr) GROUP BY ALL),
k AS (SELECT DISTINCT f, yr FROM r WHERE EXISTS (FROM r o WHERE o.f = r.f AND o.yr = r.yr - 1))
SELECT f AS franchise_id, yr AS season_year, coalesce(a.n, 0) AS arrivals, coalesce(b.n, 0) AS departures,
  coalesce(a.vorp, 0)::DOUBLE AS vorp_in, coalesce(b.vorp, 0)::DOUBLE AS vorp_out,
  (coalesce(a.vorp, 0) - coalesce(b.vorp, 0))::DOUBLE AS vorp_balance,
  coalesce(a.pay, 0)::BIGINT AS salary_in, coalesce(b.pay, 0)::BIGINT AS salary_out
FROM k LEFT JOIN a USING (f, yr) LEFT JOIN b USING (f, yr)

-- Surplus value: win shares at the season's price of a win share, less pay.
WITH p AS (SELECT * FROM player_merged_stats QUALIFY row_number() OVER (PARTITION BY player_name, season
      ORDER BY regexp_matches(team, '^[0-9]+TM$') DESC, games_played DESC, stat_id) = 1),
s AS (SELECT player_name, season, max(salary) AS salary FROM player_salaries WHERE salary IS NOT NULL GROUP BY ALL),
r AS (SELECT player_name, season, team, salary, adv_win_shares::DOUBLE AS ws FROM p JOIN s USING (player_name, season) WHERE adv_win_shares IS NOT NULL),
t AS (SELECT *, sum(salary) OVER w AS pay, sum(adv.ws) OVER w AS wins FROM r AS adv WINDOW w AS (PARTITION BY season)),
v AS (SELECT *, CASE WHEN pay > 0 AND wins > 0 THEN pay / wins END AS price FROM t)
SELECT player_name, season, team, salary, ws, round(price)::BIGINT AS ws_price, round(ws * price)::BIGINT AS market_value,
       round(ws * price - salary)::BIGINT AS surplus FROM v

-- Source salary rank against the recomputed rank.
WITH r AS (SELECT salary_id, season, salary_rank, CAST(rank() OVER (PARTITION BY season ORDER BY salary DESC) AS INTEGER) AS computed
           FROM player_salaries WHERE salary IS NOT NULL)
SELECT salary_id, season, salary_rank, computed, CAST(salary_rank - computed AS INTEGER) AS diff FROM r

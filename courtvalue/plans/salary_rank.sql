-- Salary rank within the season, highest first, ties sharing a rank.
SELECT salary_id, season, salary, CAST(rank() OVER (PARTITION BY season ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM player_salaries WHERE salary IS NOT NULL

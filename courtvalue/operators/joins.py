"""Attaching salaries to stats rows.

Salaries are keyed by exact player name and season, not by team, and a key
can hold more than one salary row. Joins never deduplicate: every salary
row of the key pairs with every stats row, as the reports are defined.

No broadcast hint is given. Adaptive execution measures each side at run
time and broadcasts only a side under the broadcast threshold; otherwise it
sort-merge joins and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALARY_KEY = ["player_name", "season"]
SALARY_FIELDS = ["salary", "salary_formatted", "salary_rank"]


def attach_salary(stats: DataFrame, salaries: DataFrame, fields=SALARY_FIELDS) -> DataFrame:
    """Left join: stats rows keep unsalaried rows; repeated keys multiply rows."""
    return stats.join(salaries.select(*SALARY_KEY, *fields), SALARY_KEY, "left")


def salaried_only(stats: DataFrame, salaries: DataFrame, fields=SALARY_FIELDS) -> DataFrame:
    """Inner join to salary rows whose salary is known (a zero salary stays)."""
    paid = salaries.where(F.col("salary").isNotNull()).select(*SALARY_KEY, *fields)
    return stats.join(paid, SALARY_KEY, "inner")

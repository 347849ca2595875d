"""Row grain of the stats and salary tables.

Players who changed team in a season have one row per team plus a season
total row whose team is ``2TM``, ``3TM`` and so on. Player-level reports need
exactly one row per player and season; team reports need the real-team rows.

The one-row-per-key reductions are written as grouped ``max_by``
aggregations rather than ``row_number`` windows: an aggregation combines
rows on the map side before the shuffle, so a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TEAM_PATTERN = r"^[0-9]+TM$"
PLAYER_KEY = ["player_name", "season"]


def is_total_team(team: Column) -> Column:
    """True for season-total rows (team ``2TM``, ``3TM``, ...)."""
    return F.coalesce(team.rlike(TOTAL_TEAM_PATTERN), F.lit(False))


def team_rows(stats: DataFrame) -> DataFrame:
    """Rows for real teams only, without the season-total rows."""
    return stats.where(~is_total_team(F.col("team")))


def preference() -> Column:
    """Total row first, then most games, then lowest stat_id."""
    return F.struct(
        is_total_team(F.col("team")).cast("int"),
        F.col("games_played"),
        -F.col("stat_id"),
    )


def player_rows(stats: DataFrame, with_teams_count: bool = False) -> DataFrame:
    """One row per exact player_name and season.

    Keeps the season-total row if there is one, else the row with the most
    games, ties broken by the lowest stat_id. ``teams_count`` (optional) is
    the number of distinct real teams of the player in the season.
    """
    # One aggregate per column, so Spark drops those of unused columns and reads only the others.
    aggs = [F.max_by(c, preference()).alias(c) for c in stats.columns if c not in PLAYER_KEY]
    if with_teams_count:
        real_team = F.when(~is_total_team(F.col("team")), F.col("team"))
        aggs.append(F.count_distinct(real_team).alias("teams_count"))
    extra = ["teams_count"] if with_teams_count else []
    return stats.groupBy(*PLAYER_KEY).agg(*aggs).select(*stats.columns, *extra)


def best_salary(salaries: DataFrame) -> DataFrame:
    """Highest non-NULL salary per exact player_name and season.

    Carries the source rank and formatted text of that salary row; equal
    top salaries resolve to the lowest salary_id.
    """
    payload = F.struct("salary", "salary_rank", "salary_formatted", "salary_id")
    order = F.struct(F.col("salary"), -F.col("salary_id"))
    return (
        salaries.where(F.col("salary").isNotNull())
        .groupBy(*PLAYER_KEY)
        .agg(F.max_by(payload, order).alias("_s"))
        .select(*PLAYER_KEY, "_s.*")
    )


def player_rows_with_salary(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Player rows with that player's highest salary of the season (or NULL)."""
    return player_rows(stats).join(best_salary(salaries), PLAYER_KEY, "left")

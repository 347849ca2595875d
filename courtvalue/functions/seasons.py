"""Season labels.

The canonical label is ``YYYY-YY`` (for example ``2023-24``); its start year
is the integer in the first four characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL_SEASON = r"^[0-9]{4}-[0-9]{2}$"


def season_year(season: Column) -> Column:
    """Start year of a season label; NULL when the first four characters are not a number."""
    return F.substring(season, 1, 4).try_cast("int")


def short_season(season: Column) -> Column:
    """A season label with a two-digit end year: ``2019-2020`` becomes ``2019-20``; other labels stay."""
    return F.regexp_replace(season, r"^([0-9]{4}-)[0-9]{2}([0-9]{2})$", "$1$2")


def _two_digits(year: Column) -> Column:
    return F.lpad((year % 100).cast("string"), 2, "0")


def canonical_season(raw: Column) -> Column:
    """Canonical ``YYYY-YY`` label from raw season text, NULL when unreadable.

    Accepted forms, after trimming: ``2023-24``; ``2023/24``; ``2023-2024``;
    and a lone year such as ``2024``, read as the season ending that year.
    """
    text = F.trim(raw)
    lone_year = F.when(text.rlike(r"^[0-9]{4}$"), text.cast("int"))
    return (
        F.when(text.rlike(CANONICAL_SEASON), text)
        .when(text.rlike(r"^[0-9]{4}/[0-9]{2}$"), F.regexp_replace(text, "/", "-"))
        .when(
            text.rlike(r"^[0-9]{4}-[0-9]{4}$"),
            F.concat(F.substring(text, 1, 5), F.substring(text, 8, 2)),
        )
        .when(
            lone_year.isNotNull(),
            F.concat((lone_year - 1).cast("string"), F.lit("-"), _two_digits(lone_year)),
        )
    )


def is_valid_season(season: Column) -> Column:
    """``YYYY-YY`` whose second part is the year after the first, mod 100."""
    first = F.substring(season, 1, 4).try_cast("int")
    second = F.substring(season, 6, 2).try_cast("int")
    return F.coalesce(season.rlike(CANONICAL_SEASON) & (second == (first + 1) % 100), F.lit(False))

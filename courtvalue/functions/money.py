"""Salary text: parsing scraped amounts and formatting dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that means "no salary listed".
MISSING_SALARY_TEXT = ["-", "", "N/A"]


def _compact(raw: Column) -> Column:
    return F.regexp_replace(F.trim(raw), r"\s", "")


def parse_salary(raw: Column) -> Column:
    """Whole dollars from '$1,234,567', '1,234,567' (inner spaces allowed) or
    '$12.3M' (millions, rounded to the dollar); NULL for anything else."""
    text = _compact(raw)
    plain = F.regexp_replace(text, ",", "")
    millions = F.regexp_extract(text, r"^\$?([0-9]+(\.[0-9]+)?)[Mm]$", 1)
    return (
        F.when(
            text.rlike(r"^\$?[0-9]{1,3}(,[0-9]{3})*$") | text.rlike(r"^\$?[0-9]+$"),
            F.regexp_replace(plain, r"^\$", "").try_cast(T.LongType()),
        )
        .when(
            millions != "",
            F.round(millions.try_cast(T.DecimalType(20, 6)) * F.lit(1_000_000), 0).cast(T.LongType()),
        )
    )


def salary_parse_status(raw: Column, parsed: Column) -> Column:
    """'ok' when parsed, 'missing' for empty or placeholder text, else 'bad'."""
    text = F.trim(raw)
    return (
        F.when(parsed.isNotNull(), "ok")
        .when(text.isNull() | text.isin(*MISSING_SALARY_TEXT), "missing")
        .otherwise("bad")
    )


def format_salary(salary: Column) -> Column:
    """'$1,234,567', or '-' when the salary is unknown."""
    return F.when(salary.isNull(), "-").otherwise(F.concat(F.lit("$"), F.format_number(salary, 0)))

"""Season and weekly-run date arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_text(game_date: Column | str) -> Column:
    """First four characters of the game date, kept as text for grouping."""
    return F.substring(_col(game_date), 1, 4)


def season_year(game_date: Column | str) -> Column:
    """Season as an int; null when the first four characters are not an integer."""
    return season_text(game_date).try_cast("int")


def strict_date(text: Column | str) -> Column:
    """Date of a ``yyyy-MM-dd`` text; null for any other shape or an impossible date."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def any_date(text: Column | str) -> Column:
    """Date of a ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``yyyy/MM/dd`` text; null for any other."""
    t = _col(text)
    others = ((r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"), (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"))
    return F.coalesce(strict_date(t), *(F.when(t.rlike(pattern), F.try_to_date(t, form)) for pattern, form in others))


def as_text(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def week_start(execution_date: Column) -> Column:
    """First day of a run's week: seven days before the execution date."""
    return F.date_sub(execution_date, 7)


def week_end(execution_date: Column) -> Column:
    """Last day of a run's week: the day before the execution date."""
    return F.date_sub(execution_date, 1)


def next_monday(date: Column) -> Column:
    """First Monday strictly after ``date``: the weekly run that covers it."""
    return F.next_day(date, "Mon")


def mondays_between(first: Column, last: Column) -> Column:
    """Array of every Monday ``M`` with ``first <= M <= last``."""
    start = F.next_day(F.date_sub(first, 1), "Mon")
    return F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 7 DAYS"))).otherwise(F.array().cast("array<date>"))

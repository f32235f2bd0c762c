"""Calendar columns derived from date text and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# The legacy warehouse spelled February as "Febuary"; kept for comparing with old loads.
LEGACY_MONTH_NAMES = MONTH_NAMES[:1] + ["Febuary"] + MONTH_NAMES[2:]

MILLIS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_slice(date: str | Column, start: int, length: int) -> Column:
    """Characters ``start..start+length-1`` (1-based) of the text as an int, NULL unless all are digits."""
    piece = F.substring(_col(date), start, length)
    return F.when(piece.rlike(r"^[0-9]+\z"), piece.try_cast("int"))


def date_parts(date: str | Column) -> dict[str, Column]:
    """Integer year, month and day cut from characters 1-4, 6-7 and 9-10; no calendar check."""
    return {"year": int_slice(date, 1, 4), "month": int_slice(date, 6, 2), "day": int_slice(date, 9, 2)}


def strict_date(date: str | Column) -> Column:
    """The date when the text is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    text = _col(date)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def month_name(month: Column, names: list[str] = MONTH_NAMES) -> Column:
    """Full English month name for 1-12, else ``Unknown``."""
    expr = F.when(F.lit(False), F.lit(None))
    for i, name in enumerate(names, start=1):
        expr = expr.when(month == i, F.lit(name))
    return expr.otherwise(F.lit("Unknown"))


def weekday_name(day: Column) -> Column:
    """Full English weekday name of a date column (NULL stays NULL)."""
    return F.date_format(day, "EEEE")


def calendar_columns(date: str | Column, compat: bool = False) -> dict[str, Column]:
    """year, month, day, month_name, dayofweek and ISO weekofyear of a date text.

    year/month/day come from fixed character positions; dayofweek and
    weekofyear only for a valid ``yyyy-MM-dd`` date. With ``compat`` the
    month name and week follow the legacy warehouse (see
    ``legacy_calendar_columns``).
    """
    parts = date_parts(date)
    if compat:
        return {**parts, **legacy_calendar_columns(date)}
    valid = strict_date(date)
    return {
        **parts,
        "month_name": month_name(parts["month"]),
        "dayofweek": weekday_name(valid),
        "weekofyear": F.weekofyear(valid),
    }


def legacy_calendar_columns(date: str | Column) -> dict[str, Column]:
    """Calendar columns as the legacy warehouse computed them.

    month_name uses the legacy spelling, and weekofyear is the ISO week of
    1 January of the year in characters 1-4 (the legacy job passed only the year).
    """
    year_text = F.substring(_col(date), 1, 4)
    jan_first = F.when(year_text.rlike(r"^[0-9]{4}$"),
                       F.try_to_date(F.concat(year_text, F.lit("-01-01")), "yyyy-MM-dd"))
    return {
        "month_name": month_name(int_slice(date, 6, 2), LEGACY_MONTH_NAMES),
        "dayofweek": weekday_name(strict_date(date)),
        "weekofyear": F.weekofyear(jan_first),
    }


def epoch_millis_to_date(millis: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone.

    Pure integer arithmetic: floor division by the length of a day, then
    ``date_from_unix_date``.
    """
    m = _col(millis).cast("long")
    days = (m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def epoch_millis_to_date_text(millis: str | Column) -> Column:
    """``yyyy-MM-dd`` text of the UTC date of epoch milliseconds (NULL stays NULL)."""
    return F.date_format(epoch_millis_to_date(millis), "yyyy-MM-dd")


def month_start(day: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(day, "month")

"""Opening-hours text and clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_hours_text(hours: str | Column) -> dict[str, Column]:
    """Split ``Day|open-close`` into day, open and close.

    No ``|`` (or NULL) gives three NULLs. One trailing ``-`` is dropped before
    splitting, so ``Sunday|9:00-`` has open 9:00 and a NULL close; empty
    pieces are NULL.
    """
    text = F.col(hours) if isinstance(hours, str) else hours
    bar = F.instr(text, "|")
    has_bar = bar > 0
    rest = F.regexp_replace(F.substring(text, bar + 1, 1 << 30), r"-\z", "")
    pieces = F.split(rest, "-", -1)
    return {
        "day": F.when(has_bar, F.substring_index(text, "|", 1)),
        "open": F.when(has_bar, F.nullif(F.get(pieces, 0), F.lit(""))),
        "close": F.when(has_bar, F.nullif(F.get(pieces, 1), F.lit(""))),
    }


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of ``H:MM`` / ``HH:MM`` (hour 0-23, minute 0-59), else NULL."""
    ok = text.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z")
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(ok, hour * 60 + minute)


def open_minutes(open_text: Column, close_text: Column) -> Column:
    """Length of an opening in minutes; closing at or before opening runs past midnight."""
    o, c = clock_minutes(open_text), clock_minutes(close_text)
    return F.when(c > o, c - o).otherwise(c - o + 1440)

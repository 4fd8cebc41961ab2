"""Date functions: strict parsing of date texts, month keys and week of month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid date text after trimming white space: YYYY-MM-DD, optionally followed by
# a space or T and HH:MM:SS. Whether the day and the time exist is checked by the cast.
DATE_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
# White space trimmed from date texts: the characters of the regex class \s.
WHITE_SPACE = " \t\n\u000b\f\r"

WEEK_MODES = ("calendar", "iso_diff")


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """Date text to ``timestamp_ntz``; null for anything that is not a real calendar day.

    Midnight unless a time of day is given. One anchored pattern check fixes the
    shape, then ``try_cast`` checks that the day and time exist (2023-02-30 is null)
    without raising under ANSI mode. The result has no time zone, so it does not
    depend on the session zone.
    """
    text = F.btrim(_as_column(c), F.lit(WHITE_SPACE))
    return F.when(text.rlike(DATE_TEXT_SHAPE), text.try_cast("timestamp_ntz"))


def year_month(ts) -> Column:
    """Month key ``yyyy-MM``; null for a null timestamp."""
    return F.date_format(_as_column(ts), "yyyy-MM")


def week_of_month(ts, mode: str = "calendar") -> Column:
    """Week of the month as int.

    ``calendar``: weeks start on Monday and the 1st is in week 1, so values run 1 to 6.
    ``iso_diff``: ISO week of the day minus ISO week of the month's 1st, plus 1; it
    goes non-positive where the ISO year turns (2021-01-04 gives -51).
    """
    d = F.to_date(_as_column(ts))
    first = F.trunc(d, "MM")
    if mode == "calendar":
        return ((F.dayofmonth(d) + F.weekday(first) - 1) / 7).cast("int") + 1
    if mode == "iso_diff":
        return (F.weekofyear(d) - F.weekofyear(first) + 1).cast("int")
    raise ValueError(f"unknown week mode {mode!r}; expected one of {WEEK_MODES}")

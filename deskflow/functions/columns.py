"""Column-level helpers: time arithmetic, rounding, text folding.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.sources.tables import as_of_value

# Accented Latin letters and the base letter each folds to (same position).
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçýÿÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuuncyyAAAAAAEEEEIIIIOOOOOUUUUNCY"


def once(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key.

    For feeds whose repeated rows are identical copies, call this after the
    filters and projections of a query: the copies agree on every column, so
    filtering first gives the same rows and lets the scan skip data.
    """
    return df.dropDuplicates([key])


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return F.timestamp_diff("HOUR", _c(start), _c(end))


def minutes_to_hours(minutes: Column, scale: int = 2) -> Column:
    """Minutes / 60 in exact decimal arithmetic, rounded half up."""
    return F.round(minutes.cast("decimal(20,0)") / F.lit(60), scale)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 x part / whole rounded half up; null when whole is 0 or null."""
    ratio = part.cast("decimal(20,0)") * F.lit(100) / F.when(whole != 0, whole.cast("decimal(20,0)"))
    return F.round(ratio, scale).cast(f"decimal(10,{scale})")


def money(c: Column, precision: int = 10) -> Column:
    """Round half up to cents."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def weekday(c: str | Column) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_c(c))


def weekday_name(c: str | Column) -> Column:
    """Full English day name."""
    return F.date_format(_c(c), "EEEE")


def time_of_day(c: str | Column) -> Column:
    """Time of day as 'HH:mm:ss' text, comparable as a string."""
    return F.date_format(_c(c), "HH:mm:ss")


def fold_text(c: str | Column) -> Column:
    """Text folded the way the source's collation compares it.

    Case, accents (composed or decomposed) and trailing blanks are ignored.
    """
    no_marks = F.regexp_replace(_c(c), r"\p{M}", "")
    return F.rtrim(F.lower(F.translate(no_marks, ACCENTED, UNACCENTED)))


def mentions(c: str | Column, *words: str) -> Column:
    """True when the text contains any of the words, ignoring case and accents."""
    folded = F.collate(_c(c), "UNICODE_CI_AI")
    cond = None
    for w in words:
        term = folded.contains(F.lit(w))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def months_before(as_of, months: int) -> Column:
    """as_of minus whole calendar months (month end clamped), as a timestamp literal."""
    t = as_of_value(as_of)
    return F.lit(_shift_months(t, -months).isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(as_of, days: int) -> Column:
    import datetime as dt

    t = as_of_value(as_of) - dt.timedelta(days=days)
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_months(t, months: int):
    """Calendar-month shift with month-end clamping (2026-03-31 - 1 month = 2026-02-28)."""
    return _shift_months(t, months)


def _shift_months(t, months: int):
    import calendar

    y, m = divmod(t.month - 1 + months, 12)
    year, month = t.year + y, m + 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c

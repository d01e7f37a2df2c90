"""Calendar labels used by every job, as Spark column expressions.

Weeks run Monday to Sunday and are named by their Sunday.  All helpers are
built-in Spark functions, so they stay inside whole-stage code generation.
Python-side helpers at the bottom work on ``datetime.date`` parameters
(cutoffs, run dates), never on table rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_FORMAT = "yyyyMMdd"
MONTH_KEY_FORMAT = "yyyyMM"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(day) -> Column:
    """1 for Monday to 7 for Sunday (``dayofweek`` would make Sunday 1)."""
    return F.weekday(_col(day)) + 1


def week_end(day) -> Column:
    """The Sunday on or after ``day``: the name of its Monday-to-Sunday week."""
    d = _col(day)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def last_sunday(day) -> Column:
    """The latest Sunday strictly before ``day``; a Sunday gives the one before."""
    d = _col(day)
    return F.date_sub(d, F.weekday(d) + 1)


def day_key(day) -> Column:
    """Eight-digit ``yyyyMMdd`` text of a date."""
    return F.date_format(_col(day), DAY_KEY_FORMAT)


def month_key(day) -> Column:
    """Six-digit ``yyyyMM`` text of a date."""
    return F.date_format(_col(day), MONTH_KEY_FORMAT)


def previous_month_key(day) -> Column:
    """``yyyyMM`` of the calendar month before the date's month."""
    return F.date_format(F.add_months(_col(day), -1), MONTH_KEY_FORMAT)


def lagged_day_key(day, lag: int = 2) -> Column:
    """``yyyyMMdd`` of the date ``lag`` days earlier (the snapshot file date)."""
    return F.date_format(F.date_sub(_col(day), lag), DAY_KEY_FORMAT)


def parse_day_key(text) -> Column:
    """Date from ``yyyyMMdd`` text after trimming; NULL unless eight digits of a real date."""
    t = F.trim(_col(text))
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, DAY_KEY_FORMAT))


def in_band(day, cutoff, far: int, near: int) -> Column:
    """``day`` lies in the inclusive range [cutoff - far, cutoff - near]."""
    c = _col(cutoff)
    return _col(day).between(F.date_sub(c, far), F.date_sub(c, near))


def run_stamp(ts) -> Column:
    """Audit time text such as ``22-May-2024-06:30:00`` (calendar year)."""
    return F.date_format(_col(ts), "dd-MMM-yyyy-HH:mm:ss")


# ---- parameters -------------------------------------------------------------


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO / ``yyyyMMdd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def require_sunday(value) -> dt.date:
    """Return the date, refusing anything but a Sunday cutoff."""
    day = as_date(value)
    if day.isoweekday() != 7:
        raise ValueError(f"cutoff {day.isoformat()} is not a Sunday")
    return day


def last_sunday_before(value) -> dt.date:
    """Python twin of :func:`last_sunday` for a run date parameter."""
    day = as_date(value)
    return day - dt.timedelta(days=day.weekday() + 1)


def sundays(start, end) -> list[dt.date]:
    """Every Sunday from ``start`` to ``end`` inclusive, earliest first."""
    first = require_sunday(start)
    last = as_date(end)
    out = []
    day = first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=7)
    return out

"""Strict date parsing and weekday arithmetic as built-in column expressions.

Weekday arithmetic uses day numbers (``unix_date``) rather than the session
time zone, so results do not depend on where the job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-05 was a Monday; unix_date counts days from 1970-01-01.
_MONDAY_OFFSET = 4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_loose_ymd(text) -> Column:
    """Year-month-day text: 4-digit year, 1- or 2-digit month and day, '-'.

    Only real calendar days parse; spaces, other separators, time suffixes and
    empty strings give null.
    """
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))


def parse_iso_date(text) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar day, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def is_weekday(d) -> Column:
    """Monday to Friday."""
    return F.dayofweek(_col(d)).between(2, 6)


def week_monday(d) -> Column:
    """Monday of the ISO week holding ``d``."""
    c = _col(d)
    return F.date_sub(c, F.pmod(F.dayofweek(c) + 5, F.lit(7)))


def weekdays_through(d) -> Column:
    """Number of Monday-to-Friday days from 1970-01-05 up to and including ``d``.

    Consecutive weekdays get consecutive numbers, across weekends too, so
    differences count weekdays and runs of weekdays are gaps-and-islands.
    """
    n = F.unix_date(_col(d)) - F.lit(_MONDAY_OFFSET)
    weeks = F.floor(n / 7)
    day_in_week = n - weeks * 7
    return (weeks * 5 + F.least(day_in_week + 1, F.lit(5))).cast("long")


def next_weekday(d) -> Column:
    """First Monday-to-Friday day after ``d``."""
    c = _col(d)
    dow = F.dayofweek(c)
    return F.date_add(c, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def period_start(d, grain: str) -> Column:
    """First day of the period holding ``d``: 'day', 'week', 'month' or 'year'."""
    if grain == "day":
        return _col(d)
    if grain == "week":
        return week_monday(d)
    if grain in ("month", "year", "quarter"):
        return F.trunc(_col(d), grain)
    raise ValueError(f"unknown grain {grain!r}")


def hours_since_day_start(ts, d) -> Column:
    """``ts`` minus midnight UTC at the start of day ``d``, in hours."""
    micros = F.unix_micros(_col(ts)) - F.unix_date(_col(d)).cast("long") * F.lit(86_400_000_000)
    return micros / F.lit(3_600_000_000.0)

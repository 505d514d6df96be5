"""Date parsing, ISO calendar parts and week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_publish_date(col: Column | str) -> Column:
    """Date from exactly ``d-M-yyyy`` text; anything else (or an impossible day) is null."""
    c = _c(col)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "d-M-yyyy"))


def iso_year(col: Column | str) -> Column:
    """ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _c(col)).cast("int")


def iso_week(col: Column | str) -> Column:
    return F.weekofyear(_c(col)).cast("int")


def week_label(year: Column | str, week: Column | str) -> Column:
    """``YYYY_Www`` label of a week."""
    return F.format_string("%d_W%02d", _c(year), _c(week))


def iso_to_day_month_year(col: Column | str) -> Column:
    """First ten characters of an ISO timestamp written as ``dd-MM-yyyy``.

    Text that does not read as a date is returned as is; null gives ''.
    """
    c = _c(col)
    parsed = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.coalesce(F.date_format(parsed, "dd-MM-yyyy"), c, F.lit(""))


def add_iso_weeks(year: Column | str, week: Column | str, steps: Column | str) -> tuple[Column, Column]:
    """(year, week) that lies ``steps`` ISO weeks after the given one."""
    y, w, s = _c(year), _c(week), _c(steps)
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    target = F.date_add(monday, (w - 1 + s) * 7)
    return iso_year(target), iso_week(target)

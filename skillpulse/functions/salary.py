"""Salary text parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SALARY = 50_000
MAX_SALARY = 10_000_000


def parse_salary(col: Column | str) -> Column:
    """Mean of every digit run in the text; null when there is none.

    Currency is ignored and a space inside a number splits it, so
    ``300 000`` is the mean of 300 and 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit("[0-9]+"), 0)
    total = F.aggregate(runs, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(runs) > 0, total / F.size(runs)).cast("double")


def mask_outliers(col: Column | str, lo: float = MIN_SALARY, hi: float = MAX_SALARY) -> Column:
    """Keep a salary inside the inclusive range, else null (the row stays)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(lo, hi), c)


def format_salary(salary: Column | str) -> Column:
    """Render an API salary struct as ``A - B CUR``, ``от A CUR``, ``до B CUR`` or ''.

    A bound of 0 or null counts as absent.
    """
    s = F.col(salary) if isinstance(salary, str) else salary
    lo = s.getField("from")
    hi = s.getField("to")
    cur = F.coalesce(s.getField("currency"), F.lit(""))
    has_lo = lo.isNotNull() & (lo != 0)
    has_hi = hi.isNotNull() & (hi != 0)
    return (
        F.when(s.isNull(), F.lit(""))
        .when(has_lo & has_hi, F.concat(lo.cast("string"), F.lit(" - "), hi.cast("string"), F.lit(" "), cur))
        .when(has_lo, F.concat(F.lit("от "), lo.cast("string"), F.lit(" "), cur))
        .when(has_hi, F.concat(F.lit("до "), hi.cast("string"), F.lit(" "), cur))
        .otherwise(F.lit(""))
    )

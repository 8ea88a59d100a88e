"""Scalar column expressions.

Every function returns a built-in Spark ``Column``, so the expressions stay
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinic_warehouse.schemas import MISSING


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_missing(c: Column | str, value=MISSING) -> Column:
    """NULL becomes the default (``'Missing Data'`` or 0); empty strings stay."""
    return F.coalesce(_col(c), F.lit(value))


def fit_text(c: Column | str, width: int) -> Column:
    """Text cut to its first ``width`` characters (Unicode code points)."""
    return F.substring(_col(c).cast("string"), 1, width)


def text_attribute(c: Column | str, width: int = 100) -> Column:
    """A dimension text attribute: cut to ``width``, NULL as ``'Missing Data'``."""
    return default_missing(fit_text(c, width))


def full_name(first: Column | str, last: Column | str, sep: str = "", width: int = 100) -> Column:
    """First and last name joined by ``sep``; ``'Missing Data'`` if either is NULL.

    ``concat`` propagates NULL, unlike ``concat_ws``, which skips it.
    """
    parts = [_col(first), _col(last)] if not sep else [_col(first), F.lit(sep), _col(last)]
    return text_attribute(F.concat(*parts), width)


def clinic_code(clinic_id: Column | str) -> Column:
    """The clinic number as the visits table stores it: ClinicID times 100."""
    return _col(clinic_id) * F.lit(100)


def date_key(c: Column | str) -> Column:
    """A date or timestamp as the integer ``yyyyMMdd``."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_labels(c: Column | str) -> dict[str, Column]:
    """Calendar labels: ``2000 - January - 1``, ``January - 2000`` and the year as text."""
    c = _col(c)
    return {
        "FullDateName": F.date_format(c, "yyyy - MMMM - d"),
        "MonthName": F.date_format(c, "MMMM - yyyy"),
        "YearName": F.year(c).cast("string"),
    }


def add_days(c: Column | str, n: Column | int) -> Column:
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(n))


def time_of_day(c: Column | str) -> Column:
    """Time of day of a timestamp, in whole seconds since midnight."""
    c = _col(c)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def repair_time(c: Column | str, fixes: dict[int, int]) -> Column:
    """Replace exact times (seconds since midnight); others and NULL pass through."""
    c = _col(c)
    out = c
    for old, new in fixes.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def hours_worked(start: Column | str, end: Column | str, overnight: bool = False) -> Column:
    """Hour boundaries crossed between two times of day given in seconds.

    08:59 to 09:01 counts 1. Without ``overnight`` the count is the absolute
    difference of the hours, so 22:00-06:00 counts 16; with it the difference
    wraps past midnight, giving 8.
    """
    diff = F.floor(_col(end) / 3600) - F.floor(_col(start) / 3600)
    out = F.pmod(diff, F.lit(24)) if overnight else F.abs(diff)
    return out.cast("int")


def visit_timestamp(day: Column | str, hour: Column, minute: Column, second: Column) -> Column:
    """A visit's wall-clock time from its day and its time-of-day parts."""
    d = _col(day)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), hour, minute, second.cast("decimal(8,6)")
    )

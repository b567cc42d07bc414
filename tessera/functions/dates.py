"""Date rules: compact integer dates, month buckets, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _calendar_date(c: Column) -> Column:
    """The date that an integer ``yyyyMMdd`` stands for, NULL if the calendar doesn't have it.

    It is worked out from the number, as parsing its text takes several times as
    long as all other rules of an order line. An impossible month or day moves the
    result on to another date, which then doesn't read like the number.
    """
    number = F.when(c.between(10_000_000, 99_999_999), c).cast("int")
    month = F.call_function("div", number, F.lit(100)).cast("int") % 100
    new_year = F.make_date(F.call_function("div", number, F.lit(10_000)).cast("int"), F.lit(1), F.lit(1))
    date = F.date_add(F.add_months(new_year, month - 1), number % 100 - 1)
    return F.when(F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date) == number, date)


def parse_compact_date(c: Column, strict: bool = False) -> Column:
    """Read an integer ``yyyyMMdd`` date.

    NULL, 0 and values whose decimal text (minus sign counted) is not eight
    characters long give NULL.  An impossible calendar date gives NULL, or an
    error when ``strict`` is set.
    """
    parsed = _calendar_date(c)
    if not strict:
        return parsed
    s = c.cast("string")
    return F.when(parsed.isNull() & (F.length(s) == 8), F.raise_error(
        F.concat(F.lit("impossible compact date: "), s)).cast("date")).otherwise(parsed)


def compact_date_class(c: Column) -> Column:
    """Classify a compact date: null, zero, bad_length, impossible or valid."""
    return (F.when(c.isNull(), F.lit("null"))
            .when(c == 0, F.lit("zero"))
            .when(F.length(c.cast("string")) != 8, F.lit("bad_length"))
            .when(_calendar_date(c).isNull(), F.lit("impossible"))
            .otherwise(F.lit("valid")))


def month_start(c: Column) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(c, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def whole_years(born: Column, as_of: Column) -> Column:
    """Completed years between two dates (age on ``as_of``)."""
    years = F.year(as_of) - F.year(born)
    before_birthday = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")

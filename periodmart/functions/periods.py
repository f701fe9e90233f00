"""Period tokens such as ``EDMS-MAY-2026`` and the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from periodmart.functions.text import capitalize


def period_date(period: Column, strict: bool = False) -> Column:
    """First day of the month a period token names.

    Parts 2 and 3 of the '-'-separated token are read as '<full month name> <yyyy>'
    in any letter case; the prefix and any later parts are ignored. A token that
    cannot be read gives NULL, or an error when ``strict``.
    """
    text = F.concat(F.split_part(period, F.lit("-"), F.lit(2)), F.lit(" "),
                    F.split_part(period, F.lit("-"), F.lit(3)))
    if strict:
        return F.to_date(text, "MMMM yyyy")
    return F.try_to_date(text, "MMMM yyyy")


def file_period_parts(period: Column) -> tuple[Column, Column]:
    """(month, year) of a file's first data line, both NULL when unreadable.

    The token needs exactly three '-'-separated parts; the month is part 2
    capitalised (not checked against month names) and the year part 3 as an integer.
    """
    parts = F.split(period, "-", -1)
    three = F.size(parts) == 3
    year = F.when(three, F.get(parts, 2).try_cast("int"))
    month = F.when(year.isNotNull(), capitalize(F.get(parts, 1)))
    return month, year


def fiscal_label(fiscal_year: Column) -> Column:
    """``2026-27`` style label: start year, '-', last two digits of the next year."""
    return F.concat(fiscal_year.cast("string"), F.lit("-"),
                    F.lpad(((fiscal_year + 1) % 100).cast("string"), 2, "0"))


def month_name(d: Column) -> Column:
    """Full English month name of a date."""
    return F.date_format(d, "MMMM")

"""Date text parsing and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then month and day of one or two digits, hyphen separated.
DATE_TEXT_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def split_date_text(text: Column) -> tuple[Column, Column, Column]:
    """Year, month and day of ``yyyy-M-d`` text that names a real calendar date.

    Anything else (``2023-02-29``, ``2023-13-01``, ``01/05/2023``, empty, null)
    gives three nulls.
    """
    day = F.try_to_date(F.when(text.rlike(DATE_TEXT_PATTERN), text), "yyyy-M-d")
    return F.year(day), F.month(day), F.dayofmonth(day)


def date_key(year: Column, month: Column, day: Column) -> Column:
    """``yyyymmdd`` as a bigint, with no calendar check; null if any part is null."""
    return year.cast("long") * 10000 + month.cast("long") * 100 + day.cast("long")

"""Clock-time text: HHMM numbers, staging checks and fact normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly HH:MM:SS, shape only (99:99:99 passes), nothing before or after.
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# HH:MM:SS with an optional fraction of one to seven digits.
CLOCK_WITH_FRACTION_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?\z"


def _trunc_div(value: Column, divisor: int) -> Column:
    """Integer division truncated toward zero, for a bigint ``value``."""
    return ((value - value % divisor) / divisor).cast("long")


def hhmm_to_clock(value: Column) -> Column:
    """An HHMM number as ``HH:MM:00`` text.

    The value is truncated to an integer; null and NaN count as 0, so they give
    ``00:00:00``.  Hours are ``(v / 100, truncated) mod 24``, never negative;
    minutes are ``(|v| mod 100) mod 60`` with no carry into the hour, so 2400
    gives ``00:00:00``, 1275 gives ``12:15:00`` and -130 gives ``23:30:00``.
    """
    v = F.coalesce(
        F.when(~F.isnan(value), value.cast("double")).try_cast("long"), F.lit(0).cast("long")
    )
    hours = F.pmod(_trunc_div(v, 100), F.lit(24))
    minutes = (F.abs(v) % 100) % 60
    return F.format_string("%02d:%02d:00", hours.cast("int"), minutes.cast("int"))


def null_invalid_clock(value: Column) -> Column:
    """Keeps text that is exactly ``HH:MM:SS``; anything else becomes null."""
    return F.when(value.rlike(CLOCK_PATTERN), value)


def normalize_clock_text(value: Column) -> Column:
    """Keeps ``HH:MM:SS`` with an optional 1-7 digit fraction, untrimmed; else null."""
    return F.when(value.rlike(CLOCK_WITH_FRACTION_PATTERN), value)


def to_fact_clock(value: Column) -> Column:
    """A staged clock value as the fact's ``HH:MM:SS.mmm`` text.

    ``HH:MM:SS`` gains ``.000``; a fraction is cut or padded to milliseconds.
    Anything that is not clock text, null included, gives null.
    """
    fraction = F.rpad(F.substring(value, 10, 3), 3, "0")
    return (
        F.when(value.rlike(CLOCK_PATTERN), F.concat(value, F.lit(".000")))
        .when(
            value.rlike(CLOCK_WITH_FRACTION_PATTERN),
            F.concat(F.substring(value, 1, 8), F.lit("."), fraction),
        )
    )

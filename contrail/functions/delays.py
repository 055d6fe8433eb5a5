"""Delay values: numeric parsing of delay text and the 2022 text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a CSV reader treats as a missing value; they label as "On time".
MISSING_VALUE_TEXTS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "NULL", "null", "None", "<NA>", "#N/A",
]

# A finite decimal number: optional sign, digits, optional fraction or exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# NaN in any spelling, optionally signed.
NAN_PATTERN = r"^(?i)[+-]?nan\z"


# Whitespace ignored around a number, as Python's float() ignores it.
WHITESPACE = " \t\n\r\x0b\x0c"


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def truncate_to_int(value: Column) -> Column:
    """A floating value as an int truncated toward zero; null, NaN and overflow give null."""
    return F.when(~F.isnan(value), value.cast("double")).try_cast("int")


def _decimal(stripped: Column) -> Column:
    parsed = F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)


def parse_decimal_text(text: Column) -> Column:
    """Delay text as a double: surrounding whitespace ignored, finite decimals only.

    Null, empty, NaN, infinities and any other text give null.
    """
    return _decimal(_strip(text))


def delay_label(text: Column) -> Column:
    """A delay as ``N minutes early``, ``N minutes late``, ``On time`` or ``Unknown``.

    Null, a missing-value text and NaN give ``On time``; other text that is not a
    finite decimal gives ``Unknown``.  N is |x| truncated toward zero, so -0.5
    gives ``0 minutes early`` and 12.9 gives ``12 minutes late``.
    """
    stripped = _strip(text)
    number = _decimal(stripped)
    whole = F.floor(F.abs(number)).cast("string")
    missing = text.isNull() | text.isin(MISSING_VALUE_TEXTS) | stripped.rlike(NAN_PATTERN)
    return (
        F.when(missing, F.lit("On time"))
        .when(number.isNull(), F.lit("Unknown"))
        .when(number < 0, F.concat(whole, F.lit(" minutes early")))
        .when(number > 0, F.concat(whole, F.lit(" minutes late")))
        .otherwise(F.lit("On time"))
    )

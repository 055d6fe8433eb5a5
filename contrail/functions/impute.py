"""Seeded imputation expressions for values the raw extracts lack.

All draws are keyed by a stable row key (the row's position in its extract),
so results are repeatable under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.draws import draw_int, draw_unit, pick

# Characters of a generated registration: upper-case letters, then digits.
TAIL_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

# Tail values the 2023 layout uses for "no tail number".
TAIL_SENTINELS = ["0", "", "NaN"]

# Distance bands of the 2023 layout and the uniform integer ranges (miles,
# bounds included) drawn for them.  The ranges do not match the labels.
DISTANCE_BAND_RANGES = {
    "Short Haul >1500Mi": (100, 150),
    "Medium Haul <3000Mi": (100, 250),
    "Long Haul <6000Mi": (200, 450),
}

# Parts of day of the 2023 layout and their hour ranges; Night is a fair coin
# between its two ranges.
DAY_PART_HOURS = {
    "Morning": (5, 11),
    "Afternoon": (12, 16),
    "Evening": (17, 20),
}
NIGHT_LABEL = "Night"
NIGHT_LATE_HOURS = (21, 23)
NIGHT_EARLY_HOURS = (0, 4)

CANCELLATION_RATE = 0.1
CANCELLATION_REASONS = ["Carrier", "Weather", "National Air System", "Security"]
NO_CANCELLATION = "No Cancellation"


def generated_tail(airline: Column, key: Column, seed: int) -> Column:
    """``N``, three drawn characters, then the carrier's last two characters.

    The suffix is ``XX`` when the carrier is null or shorter than two characters.
    """
    chars = [
        F.substring(F.lit(TAIL_ALPHABET), draw_int(seed, f"tail{i}", key, 1, len(TAIL_ALPHABET)), 1)
        for i in range(3)
    ]
    suffix = F.when(airline.isNull() | (F.length(airline) < 2), F.lit("XX")).otherwise(
        F.substring(airline, -2, 2)
    )
    return F.concat(F.lit("N"), *chars, suffix)


def fill_tail_number(tail: Column, airline: Column, key: Column, seed: int) -> Column:
    """Keeps a non-null tail (``0`` included); fills a null one with a generated tail."""
    return F.coalesce(tail, generated_tail(airline, key, seed))


def fill_tail_sentinels(tail: Column, airline: Column, key: Column, seed: int) -> Column:
    """Fills null, ``0``, empty and ``NaN`` tails; every other text is kept as is."""
    missing = tail.isNull() | tail.isin(TAIL_SENTINELS)
    return F.when(missing, generated_tail(airline, key, seed)).otherwise(tail)


def distance_for_band(band: Column, key: Column, seed: int) -> Column:
    """A uniform integer distance from the band's range; unknown bands give null."""
    expr = None
    for label, (low, high) in DISTANCE_BAND_RANGES.items():
        value = draw_int(seed, "distance", key, low, high)
        expr = F.when(band == label, value) if expr is None else expr.when(band == label, value)
    return expr


def clock_for_day_part(label: Column, key: Column, seed: int) -> Column:
    """A random ``HH:MM:SS`` inside the named part of day; other labels give null."""
    hour = None
    for name, (low, high) in DAY_PART_HOURS.items():
        value = draw_int(seed, "hour", key, low, high)
        hour = F.when(label == name, value) if hour is None else hour.when(label == name, value)
    late = draw_unit(seed, "night_coin", key) < 0.5
    night = F.when(late, draw_int(seed, "hour", key, *NIGHT_LATE_HOURS)).otherwise(
        draw_int(seed, "hour", key, *NIGHT_EARLY_HOURS)
    )
    hour = hour.when(label == NIGHT_LABEL, night)
    minute = draw_int(seed, "minute", key, 0, 59)
    second = draw_int(seed, "second", key, 0, 59)
    return F.when(hour.isNotNull(), F.format_string("%02d:%02d:%02d", hour, minute, second))


def cancelled_flag(key: Column, seed: int, rate: float = CANCELLATION_RATE) -> Column:
    """1 with probability ``rate``, else 0, whatever the row holds."""
    return F.when(draw_unit(seed, "cancelled", key) < rate, F.lit(1)).otherwise(F.lit(0))


def cancellation_reason(cancelled: Column, key: Column, seed: int) -> Column:
    """A uniform pick of the four reasons when cancelled, else ``No Cancellation``."""
    return F.when(cancelled == 1, pick(seed, "reason", key, CANCELLATION_REASONS)).otherwise(
        F.lit(NO_CANCELLATION)
    )

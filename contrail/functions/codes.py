"""Fixed code tables: carrier names to codes and cancellation reasons."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Carrier names of the 2023 layout and their two-character codes.  Matching is
# exact: case, spaces and punctuation are part of the name.
AIRLINE_NAME_CODES = {
    "Endeavor Air": "9E",
    "American Airlines Inc.": "AA",
    "Alaska Airlines Inc.": "AS",
    "JetBlue Airways": "B6",
    "Delta Air Lines Inc": "DL",
    "Frontier Airlines Inc.": "F9",
    "Allegiant Air": "G4",
    "Hawaiian Airlines Inc.": "HA",
    "American Eagle Airlines Inc.": "MQ",
    "Spirit Air Lines": "NK",
    "Southwest Airlines Co.": "WN",
    "Republic Airways": "YX",
    "PSA Airlines": "OH",
    "Skywest Airlines Inc.": "OO",
    "United Air Lines Inc.": "UA",
}

# Cancellation reason letters of the 2015 layout and the words they stand for.
CANCELLATION_REASON_CODES = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}

NO_CANCELLATION = "No Cancellation"
UNKNOWN_REASON = "Unknown Reason"


def literal_map(mapping: dict[str, str]) -> Column:
    """A literal Spark map built from a small Python dict."""
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def airline_code_for_name(name: Column, mapping: dict[str, str] | None = None) -> Column:
    """The code of an exact carrier name; any other name, and null, give null."""
    table = literal_map(mapping or AIRLINE_NAME_CODES)
    return F.when(name.isNotNull(), F.try_element_at(table, name))


def decode_cancellation_reason(cancelled: Column, reason: Column) -> Column:
    """``No Cancellation`` when the flag is 0; otherwise the word for A-D.

    Any other reason, null included, gives ``Unknown Reason``; a null flag takes
    the cancelled branch.
    """
    table = literal_map(CANCELLATION_REASON_CODES)
    decoded = F.coalesce(F.when(reason.isNotNull(), F.try_element_at(table, reason)), F.lit(UNKNOWN_REASON))
    return F.when(cancelled == 0, F.lit(NO_CANCELLATION)).otherwise(decoded)

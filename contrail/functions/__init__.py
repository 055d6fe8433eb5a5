"""Column expressions: pure ``Column -> Column`` builders, evaluated JVM-side."""

from contrail.functions.clock import (
    CLOCK_PATTERN,
    CLOCK_WITH_FRACTION_PATTERN,
    hhmm_to_clock,
    null_invalid_clock,
    normalize_clock_text,
    to_fact_clock,
)
from contrail.functions.codes import (
    AIRLINE_NAME_CODES,
    CANCELLATION_REASON_CODES,
    airline_code_for_name,
    decode_cancellation_reason,
)
from contrail.functions.dates import date_key, split_date_text
from contrail.functions.delays import (
    MISSING_VALUE_TEXTS,
    delay_label,
    parse_decimal_text,
    truncate_to_int,
)
from contrail.functions.draws import draw_int, draw_unit, pick

__all__ = [
    "AIRLINE_NAME_CODES",
    "CANCELLATION_REASON_CODES",
    "CLOCK_PATTERN",
    "CLOCK_WITH_FRACTION_PATTERN",
    "MISSING_VALUE_TEXTS",
    "airline_code_for_name",
    "date_key",
    "decode_cancellation_reason",
    "delay_label",
    "draw_int",
    "draw_unit",
    "hhmm_to_clock",
    "normalize_clock_text",
    "null_invalid_clock",
    "parse_decimal_text",
    "pick",
    "split_date_text",
    "to_fact_clock",
    "truncate_to_int",
]

"""Column expressions shared by the operators."""

from riskbook.functions.numeric import (
    normal_constants,
    parse_decimal_text,
    parse_number_text,
    round_half_even,
    safe_div,
)
from riskbook.functions.text import pad_code, strip_notes, strip_ws
from riskbook.functions.ticks import TICK_LADDER, round_to_ladder, tick_size

__all__ = [
    "TICK_LADDER",
    "normal_constants",
    "pad_code",
    "parse_decimal_text",
    "parse_number_text",
    "round_half_even",
    "round_to_ladder",
    "safe_div",
    "strip_notes",
    "strip_ws",
    "tick_size",
]

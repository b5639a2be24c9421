"""Column expressions shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from vintagekit.functions.numeric import (
    decimal_text,
    div_round_half_up,
    is_number_text,
    round_text_half_up,
    digits_only_bigint,
)
from vintagekit.functions.text import pipe_sha256
from vintagekit.functions.timeparse import parse_http_date, parse_iso_instant

__all__ = [
    "decimal_text",
    "digits_only_bigint",
    "div_round_half_up",
    "is_number_text",
    "parse_http_date",
    "parse_iso_instant",
    "pipe_sha256",
    "round_text_half_up",
]

"""Column expressions used by the operators. All are built-in Spark expressions."""

from tillroll.functions.dates import month_label, with_normalized_date
from tillroll.functions.numbers import currency_text, exact_cents, round_half_even
from tillroll.functions.text import (
    WHITESPACE,
    case_blind_equals,
    normalize_text,
    sha256_hex,
    strip_whitespace,
)

__all__ = [
    "WHITESPACE",
    "case_blind_equals",
    "currency_text",
    "exact_cents",
    "month_label",
    "normalize_text",
    "round_half_even",
    "sha256_hex",
    "strip_whitespace",
    "with_normalized_date",
]

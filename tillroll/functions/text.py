"""Text expressions: white-space stripping, case folding and digests."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts: the Unicode white-space characters
# (tabs, no-break, em and ideographic spaces, line and paragraph separators) plus the
# information separators U+001C to U+001F. Derived from the rule rather than listed.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only spaces)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def normalize_text(c: Column | str) -> Column:
    """Strip outer white space and lower-case; null stays null."""
    return F.lower(strip_whitespace(c))


def case_blind_equals(c: Column | str, value: str) -> Column:
    """True when the lower-cased text equals ``value``; false for null. Outer spaces count."""
    return F.coalesce(F.lower(_col(c).cast("string")) == F.lit(value), F.lit(False))


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of the normalised text; null stays null."""
    return F.sha2(normalize_text(c), 256)

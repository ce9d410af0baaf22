"""Strict integer parsing of text fields, as a 64-bit integer parser accepts them.

A field is valid when it is an optional '+' or '-' followed by one or more
decimal digits and nothing else. Digits of any script count by their value
(full-width '１' is 1); the value must fit in a signed 64-bit integer.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?\p{Nd}+\z"


@lru_cache(maxsize=1)
def _digit_map() -> tuple[str, str]:
    """Every non-ASCII decimal digit code point and its ASCII digit, derived from Unicode data."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by ASCII digits (ASCII text passes untouched)."""
    src, dst = _digit_map()
    return F.when(c.rlike("^[\\x00-\\x7F]*$"), c).otherwise(F.translate(c, src, dst))


def is_signed_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(SIGNED_DIGITS), F.lit(False))

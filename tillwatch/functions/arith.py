"""Integer arithmetic with 64-bit two's-complement wrap-around.

Spark's ANSI mode raises on BIGINT overflow; event producers compute deadlines
with plain 64-bit integers that wrap. These helpers take the exact path when the
result fits and wrap through DECIMAL otherwise, so a hostile timestamp can
neither fail the job nor change the arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_64 = 1 << 64
_TWO_63 = 1 << 63
_SAFE = 9_000_000_000_000  # |x| below this keeps x * 1000 + 900000 inside BIGINT


def _dec(n: int) -> Column:
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def _wrap_decimal(d: Column) -> Column:
    m = F.pmod(d, _dec(_TWO_64))
    return F.when(m >= _dec(_TWO_63), m - _dec(_TWO_64)).otherwise(m).cast("bigint")


def wrap_affine(x: Column, add: int, mul: int) -> Column:
    """(x + add) * mul as a wrapping 64-bit integer."""
    fast = (x + F.lit(add)) * F.lit(mul)
    slow = _wrap_decimal((x.cast("decimal(38,0)") + F.lit(add)) * F.lit(mul))
    return F.when((x > F.lit(-_SAFE)) & (x < F.lit(_SAFE)), fast).otherwise(slow)

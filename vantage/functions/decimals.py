"""Exact decimals of floating-point values.

A float or double becomes the decimal of its shortest printed form: the
fewest significant digits that read back to the same value at its own width
(float32 0.1 gives 0.1, not 0.100000001).

Spark's own text of a float or double always reads back, and it is already the
shortest form except for rare values where the JVM prints extra digits; those
come out with at least 16 (double) or 8 (float) significant digits. Only such
long texts go through a search over ``format_string('%.<p>g')`` candidates,
shortest first, which rounds the exact binary value, so the first candidate
that reads back is the closest shortest decimal. Everything stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

# Significant digits that always suffice to read a value back, and the length
# from which the JVM's own text may not be the shortest.
MAX_DIGITS = {"float": 9, "double": 17}
TRUSTED_DIGITS = {"float": 7, "double": 15}


def significant_digits(text: Column) -> Column:
    """Number of significant digits in a JVM number text such as ``-1.25E-7``."""
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", "")
    return F.length(F.regexp_replace(mantissa, r"^0+|0+$", ""))


def _search(x: Column, width: str, limit: int) -> Column:
    cands = []
    for p in range(1, limit + 1):
        text = F.format_string(f"%.{p}g", x)
        cands.append(F.when(text.try_cast(width) == x, text))
    return F.coalesce(*cands)


def shortest_text(x: Column, width: str) -> Column:
    """Shortest round-trip decimal text of a finite float (``width='float'``)
    or double; null for null, NaN and infinities."""
    own = x.cast("string")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    trusted = significant_digits(own) <= TRUSTED_DIGITS[width]
    return F.when(finite, F.when(trusted, own).otherwise(_search(x, width, MAX_DIGITS[width])))


def exact_decimal(x: Column, width: str, precision: int = 38, scale: int = 12) -> Column:
    """Decimal of the shortest printed form, null when it does not fit
    ``decimal(precision, scale)`` exactly (too many decimals or integer
    digits), or for NaN and infinities.
    """
    dec = shortest_text(x, width).try_cast(DecimalType(precision, scale))
    return F.when(dec.cast(width) == x, dec)


def width_of(dt: DataType) -> str | None:
    if isinstance(dt, FloatType):
        return "float"
    if isinstance(dt, DoubleType):
        return "double"
    return None

"""Rounding that agrees with rounding the exact binary value of a double.

Spark's ``round`` rounds half up and ``bround`` rounds the shortest decimal
text of a double half to even; both give 1.08 for 1.25 * 0.86, whose exact
binary value 1.0749999... rounds to 1.07.  ``exact_round`` rounds the exact
value, half to even, like CPython's ``round(x, n)``, with plain column
arithmetic (no UDF):

``p = x * 10^n`` is correct to half an ulp; Dekker's splitting recovers the
product's rounding error ``e`` exactly, and ``e`` breaks ties that ``p`` only
appears to have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = float(2**27 + 1)
_LARGE = float(2**52)


def exact_round(x: Column, digits: int) -> Column:
    """Round a double column half-to-even on its exact binary value."""
    if not 0 <= digits <= 15:
        raise ValueError("digits must be between 0 and 15")
    k = float(10**digits)
    x = x.cast("double")
    p = x * F.lit(k)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(k) - p) + lo * F.lit(k)
    nearest = F.rint(p)
    is_tie = F.abs(p - nearest) == F.lit(0.5)
    rounded = (
        F.when(is_tie & (err != F.lit(0.0)), (p + F.signum(err) * F.lit(0.5)) / F.lit(k))
        .otherwise(nearest / F.lit(k))
    )
    # Values whose scaled form has no fraction bits are already exact; so are
    # NaN and the infinities.
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.isnan(x) | (F.abs(p) >= F.lit(_LARGE)), x
    ).otherwise(rounded)


#: Up to here, sums of 3-place values fit an exact decimal however many there are.
HUGE = 1e22


def is_huge(c: Column) -> Column:
    """Whether a number is beyond what exact decimals can add up."""
    return F.abs(c) >= F.lit(HUGE)

"""Exact numeric expressions.

Prices are `decimal(12,2)`, and every published metric is rounded half away
from zero on its exact value.  Spark's decimal `avg` and `/` cut the scale to
six places, and rounding such a result again can land on the wrong side of a
tie, so means and ratios here are rounded with integer arithmetic instead:
for integers n and d, the half-away-from-zero rounding of n / d is
sign(n·d) · floor((2·|n| + |d|) / (2·|d|)).

Values taken from a pandas-style float pipeline round ties to even on the
double instead, as rint(x · 10^k) / 10^k.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def as_int(col: Column) -> Column:
    """An integer-valued expression as a 38-digit decimal integer."""
    return col.cast(WIDE)


def cents(price: Column) -> Column:
    """A 2-place decimal price (or a sum of them) as an integer count of cents."""
    return as_int(price * F.lit(100))


def int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integer decimals, exact; NULL when b is 0."""
    a, b = as_int(a), as_int(b)
    safe_b = F.when(b != 0, b)
    return as_int((a - F.pmod(a, safe_b)) / safe_b)


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """num / den rounded half away from zero to `places`, as a double.

    `num` and `den` must hold integer values.  NULL when either is NULL or
    `den` is zero.
    """
    n = as_int(num) * F.lit(10 ** places).cast(WIDE)
    d = as_int(den)
    two_n = as_int(F.abs(n) * F.lit(2))
    mag = int_div(two_n + F.abs(d), as_int(F.abs(d) * F.lit(2)))
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** places)))


def long_div(a: Column, b: Column) -> Column:
    """Integer division of longs, truncating toward zero; NULL when b is 0."""
    return F.call_function("div", a, b)


def round_ratio_long(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, in long arithmetic.

    For long inputs whose doubled magnitude fits a long, which callers prove
    from their types (2-place prices below 10^10 give cents below 10^12).
    Under ANSI mode an overflow fails the query rather than rounding wrongly.
    NULL when either is NULL or `den` is zero.
    """
    mag = long_div(F.abs(num) * F.lit(2) + F.abs(den), F.abs(den) * F.lit(2))
    return F.when(den != 0, F.when((num < 0) != (den < 0), -mag).otherwise(mag))


def cents_long(price: Column) -> Column:
    """A decimal(12,2) price as a long count of cents (exact: below 10^12)."""
    return (price * F.lit(100)).cast("long")


def half_even_double(x: Column, places: int) -> Column:
    """Round a double to `places` with ties to even on the double: rint(x·10^k)/10^k."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct_change(new: Column, old: Column) -> Column:
    """(new − old) / old × 100 as an exact decimal; NULL when old is 0 or NULL.

    For `decimal(12,2)` inputs the quotient keeps 15 places.
    """
    return F.try_divide((new - old) * F.lit(100), old)


def mean_rounded(total: Column, count: Column, total_scale: int, places: int) -> Column:
    """Exact mean total / count rounded half away from zero to `places`.

    `total` is a decimal sum with `total_scale` decimal places; it is scaled to
    an integer before dividing, so no precision is lost.
    """
    num = as_int(total * F.lit(10 ** total_scale).cast(WIDE))
    den = as_int(count) * F.lit(10 ** total_scale).cast(WIDE)
    return round_ratio(num, den, places)


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-to-Friday days in [start, end]; 0 when end < start.

    Closed form: 5 per whole week of the span plus the weekdays among the
    remaining r days, which start on start's weekday d (0 = Monday); of
    those r days, Saturday falls among them when (5 − d) mod 7 < r and
    Sunday when (6 − d) mod 7 < r.
    """
    n = F.datediff(end, start) + 1
    r = F.pmod(n, F.lit(7))
    d = F.weekday(start)
    weekend = (F.when(F.pmod(F.lit(5) - d, F.lit(7)) < r, 1).otherwise(0)
               + F.when(F.pmod(F.lit(6) - d, F.lit(7)) < r, 1).otherwise(0))
    count = F.floor(n / 7).cast("long") * 5 + r - weekend
    return F.when(n > 0, count).otherwise(F.lit(0)).cast("long")

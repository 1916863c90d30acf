"""Exact fixed-point arithmetic on unsigned 64-bit values.

Spark's ``div`` on decimals returns a wrapping BIGINT and ``/`` rounds, so
exact floors are built from ``(a - a % b) / b`` with ``try_divide`` (null on
overflow) and checked against the signed 64-bit range before narrowing.
Numerators that would exceed 38 digits are split into at most two divisions
by powers of ten, so no intermediate value leaves DECIMAL(38,0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dexlake.functions.binary import I64_MAX

D38 = "decimal(38,0)"


def pow10(k: Column) -> Column:
    """10^k as DECIMAL(38,0) for 0 <= k <= 37, built from text (never float pow)."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), k.cast("int"))).cast(D38)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative decimals; null when b = 0 or the quotient is huge."""
    a38, b38 = a.cast(D38), b.cast(D38)
    q = F.try_divide(a38 - a38 % b38, b38)
    return F.when(b38 != 0, q.cast(D38))


def scaled_floor_div(num: Column, den: Column, exp: Column, limit: int = I64_MAX) -> Column:
    """Exact floor(num * 10^exp / den) as DECIMAL(38,0), or null when it exceeds ``limit``.

    ``num`` and ``den`` are unsigned 64-bit values (at most 20 digits), ``den`` > 0,
    0 <= exp <= 38 and ``limit`` <= 2^63-1.  Three flat cases keep every
    intermediate inside DECIMAL(38,0) and the expression tree small:

    * exp <= 18: num * 10^exp has at most 38 digits, divide once;
    * exp <= 36: a result within the limit needs num < den, so t = num * 10^18
      fits and the quotient is floor(t / den) * 10^(exp-18) plus the floor of
      the remainder scaled by the same power;
    * exp <= 38: likewise num * 10^18 < den is needed, so num * 10^36 fits.
    """
    n, d = num.cast(D38), den.cast(D38)
    e = exp.cast("int")
    lim = F.lit(limit).cast(D38)

    def two_step(t: Column, k: Column) -> Column:
        p = pow10(k)
        return floor_div(t, d) * p + floor_div((t % d) * p, d)

    t18 = n * pow10(F.lit(18))
    q = (
        F.when(e <= 18, floor_div(n * pow10(F.least(e, F.lit(18))), d))
        .when((e <= 36) & (n < d), two_step(t18, F.greatest(e - 18, F.lit(0))))
        .when((e <= 38) & (n < d) & (t18 < d), two_step(t18 * pow10(F.lit(18)), F.greatest(e - 36, F.lit(0))))
    )
    return F.when(q <= lim, q)


def trunc_double_to_bigint(x: Column) -> Column:
    """Truncate a double toward zero as BIGINT; null when not finite or beyond the signed range."""
    ok = x.isNotNull() & ~F.isnan(x) & (x < F.lit(9.223372036854775807e18)) & (x > F.lit(-9.223372036854775808e18))
    return F.when(ok, x.cast("bigint"))


def fits_i64(u: Column) -> Column:
    return u <= F.lit(I64_MAX)


def to_i64(u: Column) -> Column:
    """Narrow an unsigned DECIMAL(20,0) to BIGINT, null above 2^63-1."""
    return F.when(u <= F.lit(I64_MAX), u.cast("bigint"))

"""Standard normal distribution function as a Spark expression.

Spark has no ``erf``. This is Hart's double-precision algorithm (Computer
Approximations, 1968) as published by G. West, "Better approximations to
cumulative normal functions" (2005): a rational function for |x| below
10/sqrt(2) and a continued fraction above, with the tail taken as 0 beyond 37.
Its absolute error is about 1e-16, which matters because the rebalancing band
is a hard threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's numerator coefficients, highest power first.
HART_P = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
# Hart's denominator coefficients, highest power first.
HART_Q = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Switch from the rational function to the continued fraction at 10 / sqrt(2).
HART_SWITCH = 7.07106781186547
# Beyond this |x| the tail underflows; it is taken as 0.
HART_CUTOFF = 37.0
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _horner(coefficients: tuple[float, ...], x: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_tail(x: Column) -> Column:
    """P(Z <= -|x|) for a standard normal Z."""
    a = F.abs(x)
    gauss = F.exp(-(a * a) / F.lit(2.0))
    rational = gauss * _horner(HART_P, a) / _horner(HART_Q, a)
    frac = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + F.lit(k) / frac
    continued = gauss / frac / F.lit(SQRT_2PI)
    return (
        F.when(a > F.lit(HART_CUTOFF), F.lit(0.0))
        .when(a < F.lit(HART_SWITCH), rational)
        .otherwise(continued)
    )


def normal_cdf(x: Column) -> Column:
    """Phi(x); NULL stays NULL."""
    tail = normal_tail(x)
    return F.when(x > F.lit(0.0), F.lit(1.0) - tail).otherwise(tail)


def normal_cdf_py(x: float) -> float:
    """The same algorithm on one Python float, for checks and small helpers."""
    a = abs(x)
    if a > HART_CUTOFF:
        tail = 0.0
    else:
        gauss = math.exp(-a * a / 2.0)
        if a < HART_SWITCH:
            num = HART_P[0]
            for c in HART_P[1:]:
                num = num * a + c
            den = HART_Q[0]
            for c in HART_Q[1:]:
                den = den * a + c
            tail = gauss * num / den
        else:
            frac = a + 0.65
            for k in (4.0, 3.0, 2.0, 1.0):
                frac = a + k / frac
            tail = gauss / frac / SQRT_2PI
    return 1.0 - tail if x > 0 else tail

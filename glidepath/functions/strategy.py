"""The allocation rule as column formulas.

The target equity weight is the size of a Black-Scholes put delta struck at a
markup over the trailing high: the further the index falls below its high,
the more equity the rule holds. Volatility and maturity are constants.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.normal import normal_cdf
from glidepath.params import DEFAULT_PARAMS, StrategyParams


def trailing_strike(close: Column, peak: Column, markup: float = DEFAULT_PARAMS.markup) -> Column:
    """markup x greatest(peak, close); a NULL peak is skipped, a NULL close gives NULL."""
    return F.when(close.isNotNull(), F.greatest(peak, close) * F.lit(markup))


def d1_score(close: Column, strike: Column, params: StrategyParams = DEFAULT_PARAMS) -> Column:
    """(ln(close / strike) + vol^2 / 2 x years) / (vol x sqrt(years)), no interest rate."""
    drift = params.vol * params.vol / 2.0 * params.years
    scale = params.vol * math.sqrt(params.years)
    return (F.log(close / strike) + F.lit(drift)) / F.lit(scale)


def target_weight(d1: Column) -> Column:
    """1 - Phi(d1): the put delta's size used as the target equity weight."""
    return F.lit(1.0) - normal_cdf(d1)


def first_pass_seed(target: Column, band: float = DEFAULT_PARAMS.band) -> Column:
    """The first-pass weight: target when it exceeds the band, else 0 (NULL target gives 0)."""
    return F.when(target > F.lit(band), target).otherwise(F.lit(0.0))


def rebalance_signal(target: Column, drifted: Column, band: float = DEFAULT_PARAMS.band) -> Column:
    """1 when target and drifted weight differ by strictly more than the band, else 0."""
    return F.when(F.abs(target - drifted) > F.lit(band), F.lit(1)).otherwise(F.lit(0))


def held_weight(target: Column, drifted: Column, signal: Column) -> Column:
    """The weight held: target on a signal, otherwise the drifted weight."""
    return F.when(signal == F.lit(1), target).otherwise(drifted)


def exposure_text(exposure: Column) -> Column:
    """Exposure rounded half-even to four places, as a percentage with two decimals.

    Rounding happens on the scaled decimal so no float noise reaches the text.
    """
    pct = (F.bround(exposure.cast("decimal(38,12)"), 4) * F.lit(100)).cast("decimal(38,2)")
    return F.when(exposure.isNotNull(), F.concat(pct.cast("string"), F.lit("%")))

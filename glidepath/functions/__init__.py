"""Column expressions: parsing, cleaning and the allocation formulas.

Every function here returns a built-in Spark Column, so it runs inside
whole-stage code generation; nothing evaluates in Python.
"""

from glidepath.functions.normal import normal_cdf
from glidepath.functions.prices import (
    clean_price,
    format_dt,
    parse_quote_ts,
    parse_trade_date,
    prefix_code,
)
from glidepath.functions.strategy import (
    d1_score,
    exposure_text,
    first_pass_seed,
    held_weight,
    rebalance_signal,
    target_weight,
    trailing_strike,
)
from glidepath.functions.text import repair_mojibake

__all__ = [
    "clean_price",
    "d1_score",
    "exposure_text",
    "first_pass_seed",
    "format_dt",
    "held_weight",
    "normal_cdf",
    "parse_quote_ts",
    "parse_trade_date",
    "prefix_code",
    "rebalance_signal",
    "repair_mojibake",
    "target_weight",
    "trailing_strike",
]

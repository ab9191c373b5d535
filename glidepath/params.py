"""Strategy parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class StrategyParams:
    """Constants of the allocation rule.

    window   rows in the trailing high (current row included)
    markup   strike = markup x greatest(trailing high, close)
    vol      constant annual volatility used in d1
    years    constant maturity used in d1
    band     rebalance when |target - drifted| exceeds it (strictly)

    markup, vol and band may also be columns, to run several settings in one plan.
    """

    window: int = 250
    markup: float | Column = 1.2
    vol: float | Column = 0.15
    years: float = 5.0
    band: float | Column = 0.01


DEFAULT_PARAMS = StrategyParams()

# Daily publication: the model portfolio is frozen from the quotes of the day
# before 11:32, counting quotes that arrive up to ten minutes after it.
DEFAULT_CUTOFF = dt.timedelta(hours=11, minutes=32)
DEFAULT_LATENESS = dt.timedelta(minutes=10)

"""The allocation rule as an account lives it: today drifts from what was really held yesterday.

Whether a day rebalances depends on all days before it, which no window expression can state. The
index rows of a market, one per date, are therefore walked in date order in one task per market.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame

from glidepath.params import DEFAULT_PARAMS


def walk_band(targets: Sequence[float | None], returns: Sequence[float], band: float) -> tuple[list[int], list[float]]:
    """Signal and held weight of each day: the target if the drifted weight is off by more than ``band``.

    The weight starts at 0. A missing target gives no signal; the weight drifts on.
    """
    signals, weights, held = [], [], 0.0
    for i, (target, ret) in enumerate(zip(targets, returns)):
        drifted = held * (1.0 + ret) if i else 0.0
        moves = target is not None and abs(target - drifted) > band
        held = target if moves else drifted
        signals.append(int(moves))
        weights.append(held)
    return signals, weights


def recursive_weights(signals: DataFrame, band: float = DEFAULT_PARAMS.band) -> DataFrame:
    """market, trade_date, signal and held of the recursive rule.

    ``signals`` needs market, trade_date, target and index_ret, one row per market and date. Later
    rows change no earlier one.
    """

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date")
        targets = [None if pd.isna(t) else t for t in rows.target.tolist()]
        signal, held = walk_band(targets, rows.index_ret.tolist(), band)
        return pd.DataFrame({"market": rows.market, "trade_date": rows.trade_date, "signal": signal, "held": held})

    rows = signals.select("market", "trade_date", "target", "index_ret")
    return rows.groupBy("market").applyInPandas(walk, "market string, trade_date date, signal int, held double")

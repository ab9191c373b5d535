"""Sleeves divided so that they fluctuate least, from past returns only."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from glidepath.operators import calendar as C
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw

WINDOW_DATES = 250
# Covariances between funds are estimated with more error than variances, so they count for less.
COVARIANCE_KEPT = 0.9


def steadiest_shares(covariance: np.ndarray) -> np.ndarray:
    """Shares, none negative and summing to 1, of the least variance under a positive definite ``covariance``.

    Up to their sum these are the y >= 0 with (covariance y) = 1 where y > 0 and >= 1 elsewhere. Funds
    enter one at a time, the one that lowers the variance most first, and leave when their share
    would turn negative.
    """
    covariance = covariance / np.diag(covariance).mean()
    y, held = np.zeros(len(covariance)), np.zeros(len(covariance), dtype=bool)
    while not held.all():
        gain = np.where(held, -np.inf, 1.0 - covariance @ y)
        if gain.max() <= 1e-10:
            break
        held[np.argmax(gain)] = True
        while True:
            goal = np.zeros(len(y))
            goal[held] = np.linalg.solve(covariance[np.ix_(held, held)], np.ones(held.sum()))
            falling = held & (goal <= 0.0)
            if not falling.any():
                y = goal
                break
            # Go towards the goal until the first share reaches 0, and let that fund go.
            steps = np.where(falling, y / np.where(falling, y - goal, 1.0), np.inf)
            y = y + steps.min() * (goal - y)
            held &= steps > steps.min()
            y[~held] = 0.0
    return y / y.sum()


def sleeve_shares(fund_days: DataFrame) -> DataFrame:
    """Share of each fund in its sleeve, per market and month.

    ``fund_days`` has market, sleeve, code, trade_date, close and asset_ret with a row for every fund on
    every date of its market's calendar. A month's shares rest on the 250 dates before its first date; a
    month with fewer has none. Funds without a close before those dates, or whose returns in them are all
    equal, have no row. The returns of one sleeve, a number per fund and date, are one group.
    """

    def months(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["code", "trade_date"])
        table = rows.pivot(index="trade_date", columns="code", values="asset_ret").sort_index()
        listed = rows[rows.close.notna()].groupby("code").trade_date.min()
        dates, returns, funds = table.index.to_numpy(), table.to_numpy(), table.columns.to_numpy()
        first_close = np.array([np.searchsorted(dates, listed[c]) if c in listed.index else len(dates) for c in funds])
        names = np.array([d.strftime("%Y-%m") for d in dates])
        found = []
        for start in np.flatnonzero(np.r_[True, names[1:] != names[:-1]]):
            if start < WINDOW_DATES:
                continue
            window = returns[start - WINDOW_DATES : start]
            part = np.flatnonzero((first_close < start - WINDOW_DATES) & (np.ptp(window, axis=0) > 0.0))
            if len(part):
                full = np.atleast_2d(np.cov(window[:, part], rowvar=False))
                shrunk = np.where(np.eye(len(part), dtype=bool), full, COVARIANCE_KEPT * full)
                found += [(*key, names[start], funds[i], s) for i, s in zip(part, steadiest_shares(shrunk))]
        return pd.DataFrame(found, columns=["market", "sleeve", "month", "code", "share"])

    schema = "market string, sleeve string, month string, code string, share double"
    columns = ["market", "sleeve", "code", "trade_date", "close", "asset_ret"]
    return fund_days.select(*columns).groupBy("market", "sleeve").applyInPandas(months, schema)


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How to divide every sleeve in each month so that it fluctuates least."""
    t = load_raw(spark, data_dir)
    bars = C.attach_universe(B.asset_series(t.asset_bars, distinct=False), t.fund_universe)
    return sleeve_shares(C.align_calendar(bars, C.universe_dim(t.fund_universe)))

"""Least-variance shares against the conditions that only the best shares meet."""

import numpy as np
import pytest

from glidepath.plans import daily
from glidepath.plans.steady_sleeves import minimum_variance_weights, steadiest_shares


def assert_steadiest(shares, covariance):
    """No fund would lower the variance by growing, which for a convex problem proves the minimum."""
    assert shares.min() >= 0.0 and shares.sum() == pytest.approx(1.0)
    variance = shares @ covariance @ shares
    assert (covariance @ shares).min() >= variance * (1 - 1e-8)


def test_steadiest_shares():
    generator = np.random.default_rng(5)
    for n in [1, 2, 3, 8, 30] * 20:
        returns = generator.normal(size=(40, n)) * generator.uniform(0.001, 1.0, n) + generator.normal(size=(40, 1)) * generator.uniform(0, 0.5)
        full = np.atleast_2d(np.cov(returns, rowvar=False))
        covariance = 0.9 * full + 0.1 * np.diag(np.diag(full))
        assert_steadiest(steadiest_shares(covariance), covariance)
    assert steadiest_shares(np.eye(4)) == pytest.approx([0.25] * 4)


def test_sleeves_of_every_month(spark, odd):
    got = minimum_variance_weights(spark, odd).toPandas()
    rows = daily.backtest_positions(spark, odd).where("profile = 'neutral'").toPandas()
    closes = daily.align_calendar(spark, odd).where("close IS NOT NULL").toPandas().groupby(["market", "code"]).trade_date.min()
    want = 0
    for (market, sleeve), own in rows.groupby(["market", "sleeve"]):
        table = own.pivot(index="trade_date", columns="code", values="asset_ret").sort_index()
        months = [d.strftime("%Y-%m") for d in table.index]
        for month in sorted(set(months)):
            start = months.index(month)
            if start < 250:
                continue
            window = table.iloc[start - 250 : start]
            funds = [c for c in table.columns if (market, c) in closes.index and closes[market, c] < window.index[0] and window[c].nunique() > 1]
            found = got[(got.market == market) & (got.sleeve == sleeve) & (got.month == month)].set_index("code").share
            assert sorted(found.index) == sorted(funds)
            if funds:
                covariance = window[funds].cov().to_numpy()
                covariance = np.where(np.eye(len(funds), dtype=bool), covariance, 0.9 * covariance)
                assert_steadiest(found[funds].to_numpy(), covariance)
                want += len(funds)
    assert len(got) == want > 100

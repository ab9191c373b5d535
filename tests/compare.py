"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "index_bars", "asset_bars", "index_names", "asset_names", "markets", "fund_universe",
    "risk_profiles", "index_ticks", "asset_ticks", "model_portfolio",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], rel: float = 1e-9, abs_: float = 1e-12):
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{c}: {x} != {y} in {ra} vs {re_}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{c}: {x} != {y}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"

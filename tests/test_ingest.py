"""Ingestion of hand-made bars and names: the clean tables and what is quarantined."""

import datetime as dt

import pytest

from glidepath.plans import daily, ingest
from glidepath.session import run_folder
from glidepath.sources.tables import RAW_SCHEMAS, table_path

NAME = "가나"
GARBLED = NAME.encode("euc-kr").decode("latin-1") + "  "
NAN = float("nan")

TABLES = {
    "markets": [("M1", "00001", "f1")],
    "index_names": [("00001", GARBLED), ("00002", "unused")],
    "index_bars": [
        ("20240102", "00001", 1.0, NAN, 0.0, 10.0),
        ("20240102", "00001", 1.0, NAN, 0.0, 10.0),
        ("20240103", "00001", None, None, None, None),
        ("20240230", "00001", None, None, None, 10.0),
        ("20240102", "00002", None, None, None, 10.0),
        ("20240102", "00003", None, None, None, 10.0),
    ],
    "fund_universe": [("ISIN1", "A000001", "label", "equity", "M1")],
    "asset_names": [("000001", GARBLED), ("000002", "\xff\xff")],
    "asset_bars": [
        ("20240102", "000001", 1.0, 2.0, 0.5, 1.5),
        ("20240102", "000001", 1.0, 2.0, 0.5, 1.5),
        ("20240102", "000002", None, None, None, NAN),
        ("20240102", "000003", None, None, None, 3.0),
        ("2024010", "000001", None, None, None, 3.0),
    ],
}


@pytest.fixture(scope="module")
def raw(spark) -> str:
    folder = run_folder(spark, "test-ingest")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_index_bars(spark, raw):
    out = run_folder(spark, "test-ingest-out")
    clean = {r.trade_date: r for r in ingest.ingest_index_history(spark, raw, out).collect()}
    assert set(clean) == {dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    first = clean[dt.date(2024, 1, 2)]
    assert tuple(first) == ("M1", dt.date(2024, 1, 2), "00001", NAME, 1.0, None, None, 10.0)
    assert clean[dt.date(2024, 1, 3)].close is None
    assert rows(spark.read.parquet(f"{out}/index_quarantine"), "scode", "td", "reason") == [
        ("00001", "20240103", "missing_close"),
        ("00001", "20240230", "bad_date"),
        ("00002", "20240102", "no_market"),
        ("00003", "20240102", "no_master"),
    ]


def test_asset_bars(spark, raw):
    out = run_folder(spark, "test-ingest-out")
    clean = {r.code: tuple(r) for r in ingest.ingest_asset_history(spark, raw, out).collect()}
    day = dt.date(2024, 1, 2)
    assert clean == {
        "A000001": ("M1", "A000001", day, NAME, 1.0, 2.0, 0.5, 1.5),
        "A000002": (None, "A000002", day, None, None, None, None, None),
    }
    assert rows(spark.read.parquet(f"{out}/asset_bar_quarantine"), "code", "td", "reason") == [
        ("000001", "2024010", "bad_date"),
        ("000003", "20240102", "no_master"),
    ]
    assert rows(spark.read.parquet(f"{out}/asset_name_quarantine"), "code", "reason") == [("000002", "undecodable_name")]


def test_backtest_writes_where_told(spark, odd):
    out = run_folder(spark, "test-backtest-out")
    n = daily.backtest(spark, odd, out).count()
    assert spark.read.parquet(f"{out}/performance").count() == n
    assert spark.read.parquet(f"{out}/positions").count() == 6 * n

"""Corrected closes of old bars: work out which stored positions change, and change only those.

A store is a folder with the tables index_bars, asset_bars and positions, each kept in versions. A
corrected index close can move the weights of its market on later dates, a corrected fund close the
returns of that fund. Both are worked out from the old and the new bars, for the markets and funds with
corrections alone; the stored positions are then compared only on the dates that really moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.prices import prefix_code
from glidepath.operators.allocation import sleeve_weight
from glidepath.operators.calendar import attach_universe, own_returns, universe_dim
from glidepath.operators.signals import index_signals
from glidepath.plans.daily import _backtest
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.sink import write_table
from glidepath.sources.tables import RAW_SCHEMAS, RawTables
from glidepath.sources.versions import current_rows, next_version, store_version

BAR_KEYS = {"index_bars": ["scode", "td"], "asset_bars": ["code", "td"]}
CLOSES = {"index_bars": "close_p", "asset_bars": "close_ap"}
POSITION_KEYS = ["market", "profile", "trade_date", "code"]
TOLERANCE = 1e-9


def store_history(t: RawTables, store: str) -> None:
    """Begin a store with the bars of ``t`` and the backtest's positions over them."""
    store_version(t.index_bars, f"{store}/index_bars")
    store_version(t.asset_bars, f"{store}/asset_bars")
    store_version(_backtest(t.spark, t.data_dir).positions, f"{store}/positions")


def _real_corrections(stored: DataFrame, corrections: DataFrame, table: str) -> DataFrame:
    """The corrections that replace a stored bar and differ from it, each once.

    Only stored bars that have a correction are grouped.
    """
    keys, names = BAR_KEYS[table], [c.split()[0] for c in RAW_SCHEMAS[table].split(", ")]
    rest = [c for c in names if c not in keys]
    old = stored.join(corrections.select(*keys), keys, "left_semi").select(*keys, F.struct(*rest).alias("_old")).dropDuplicates(keys)
    new = corrections.select(*keys, F.struct(*rest).alias("_new")).dropDuplicates(keys)
    return new.join(old, keys).where(~F.col("_new").eqNullSafe(F.col("_old"))).select(*keys, "_new.*").select(*names)


def _corrected(stored: DataFrame, corrections: DataFrame, table: str) -> DataFrame:
    return stored.join(corrections.select(*BAR_KEYS[table]), BAR_KEYS[table], "left_anti").unionByName(corrections)


def _moved(old: DataFrame, new: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Keys at which ``column`` differs, with its new value."""
    pairs = new.select(*keys, F.col(column).alias(f"{column}_new")).join(old.select(*keys, F.col(column).alias("_old")), keys)
    return pairs.where(~F.col(f"{column}_new").eqNullSafe(F.col("_old"))).drop("_old")


def _differs(new: Column, old: Column) -> Column:
    return F.coalesce(F.abs(new - old) > TOLERANCE, new.isNull() != old.isNull())


def changed_positions(positions: DataFrame, moved_weights: DataFrame, moved_returns: DataFrame, universe: DataFrame, profiles: DataFrame) -> DataFrame:
    """``positions`` whose return or weight changes, with old and new values of both.

    ``moved_weights`` has market, trade_date and held_new, ``moved_returns`` market, code, trade_date
    and asset_ret_new; all other positions are left alone. Both are brought together per fund and date
    first, so that the positions, by far the largest table, are joined to them once.
    """
    c = F.col
    ratios = profiles.select("profile", "ratio")
    # A value that moved to NULL must be told from one that didn't move.
    weights = moved_weights.join(universe.select("market", "code").distinct(), "market").withColumn("_w", F.lit(True))
    moved = weights.join(moved_returns.withColumn("_r", F.lit(True)), ["market", "code", "trade_date"], "full")
    rows = (
        positions.join(moved, ["market", "code", "trade_date"])
        .join(universe.select("market", "code", "funds"), ["market", "code"])
        .join(ratios, "profile")
    )
    weight = F.when(c("_w"), sleeve_weight(c("held_new") * c("ratio"), c("sleeve"), c("funds"))).otherwise(c("weight"))
    ret = F.when(c("_r"), c("asset_ret_new")).otherwise(c("asset_ret"))
    both = rows.select(*POSITION_KEYS, "name", "sleeve", c("asset_ret").alias("asset_ret_old"), ret.alias("asset_ret_new"), c("weight").alias("weight_old"), weight.alias("weight_new"))
    return both.where(_differs(c("asset_ret_new"), c("asset_ret_old")) | _differs(c("weight_new"), c("weight_old")))


def restate(spark: SparkSession, store: str, index_corrections: DataFrame, asset_corrections: DataFrame, t: RawTables) -> DataFrame:
    """Put corrected bars into the store, update its positions, and return every position that changed.

    A correction replaces the stored bar of the same code and date; one without such a bar is left
    out. Positions are written before the bars, so a run that was stopped can be repeated; repeating a
    finished one changes nothing. Only one restatement of a store may run at a time.
    """
    bars = {name: current_rows(spark, f"{store}/{name}", keys) for name, keys in BAR_KEYS.items()}
    work = run_folder(spark, "restatement")
    # Written first, so that Spark knows how few they are when it plans the joins with the stored bars.
    given = {"index_bars": index_corrections, "asset_bars": asset_corrections}
    given = {name: write_table(rows, f"{work}/given/{name}") for name, rows in given.items()}
    fixes = {name: write_table(_real_corrections(bars[name], given[name], name), f"{work}/{name}") for name in BAR_KEYS}

    markets = t.markets.join(fixes["index_bars"].select(F.col("scode").alias("index_code")).distinct(), "index_code", "left_semi")
    signals = [index_signals(B.index_series(b, markets)) for b in (bars["index_bars"], _corrected(bars["index_bars"], fixes["index_bars"], "index_bars"))]
    moved_weights = _moved(*signals, ["market", "trade_date"], "held")

    funds = t.fund_universe.join(fixes["asset_bars"].select(prefix_code("code").alias("code")).distinct(), "code", "left_semi")
    returns = [
        own_returns(attach_universe(B.asset_series(b, distinct=False), funds).select("market", "code", "trade_date", "close"))
        for b in (bars["asset_bars"], _corrected(bars["asset_bars"], fixes["asset_bars"], "asset_bars"))
    ]
    moved_returns = _moved(*returns, ["market", "code", "trade_date"], "asset_ret")

    positions = current_rows(spark, f"{store}/positions", POSITION_KEYS)
    changes = write_table(changed_positions(positions, moved_weights, moved_returns, universe_dim(t.fund_universe), t.risk_profiles), f"{work}/changes")
    version = next_version(spark, *(f"{store}/{name}" for name in ("positions", *BAR_KEYS)))
    new = changes.select(*POSITION_KEYS, "name", "sleeve", F.col("asset_ret_new").alias("asset_ret"), F.col("weight_new").alias("weight"))
    store_version(new, f"{store}/positions", version)
    for name, rows in fixes.items():
        store_version(rows, f"{store}/{name}", version)
    return changes.select(*POSITION_KEYS, "asset_ret_old", "asset_ret_new", "weight_old", "weight_new")

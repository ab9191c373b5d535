"""Earlier times at which an index stood below its high in the same way as one does now."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.operators.series import rolling_high
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw

HIGH_DATES = 250
RUN, AFTER = 60, 60
MATCHES = 5
# Runs are first compared by the means of so many successive values.
STEP = 10
PATTERNS_PER_BLOCK = 256


def _means(runs: np.ndarray) -> np.ndarray:
    return runs.reshape(*runs.shape[:-1], RUN // STEP, STEP).mean(axis=-1)


def apart(places: np.ndarray, distances: np.ndarray) -> list[int]:
    """Which runs to take: the nearest, then again and again the nearest that overlaps none taken."""
    taken: list[int] = []
    for i in np.lexsort((places, distances)):
        if all(abs(places[i] - places[j]) >= RUN for j in taken):
            taken.append(i)
            if len(taken) == MATCHES:
                break
    return taken


def nearest_runs(runs: np.ndarray, means: np.ndarray, pattern: np.ndarray) -> list[tuple[int, float]]:
    """Places and distances of the up to five nearest runs that don't overlap.

    The distance between means never exceeds that between the runs themselves. Runs are measured in
    that order, until no further one can come as near as the last match.
    """
    bounds = np.sqrt(np.mean((means - _means(pattern)) ** 2, axis=1))
    order = np.argsort(bounds, kind="stable")
    measured = 4 * RUN
    while True:
        places = order[:measured]
        distances = np.sqrt(np.mean((runs[places] - pattern) ** 2, axis=1))
        taken = apart(places, distances)
        rest = order[measured:]
        if not len(rest) or (len(taken) == MATCHES and distances[taken[-1]] < bounds[rest[0]] * (1 - 1e-9)):
            return [(int(places[i]), float(distances[i])) for i in taken]
        measured *= 4


def similar_declines(series: DataFrame, blocks: int = 1) -> DataFrame:
    """Per market, the five stretches of 60 dates, of any market, most like its last 60, and what came next.

    ``series`` has market, trade_date and close, one row per date; missing closes are skipped. What is
    compared is the close over the highest of the last 250. The patterns of all markets are dealt to
    ``blocks`` blocks, and each history is searched once for every block. Only the five best runs of a
    history leave its task for each pattern, which is enough: overlaps count within one market alone.
    """
    closes = series.where(F.col("close").isNotNull())
    depth = F.col("close") / rolling_high("close", ["market"], HIGH_DATES)
    days = closes.select("market", "trade_date", "close", depth.alias("depth"))
    newest = F.row_number().over(Window.partitionBy("market").orderBy(F.col("trade_date").desc()))
    last = days.withColumn("_n", newest).where((F.col("_n") <= RUN) & F.col("depth").isNotNull())
    patterns = (
        last.groupBy("market")
        .agg(F.array_sort(F.collect_list(F.struct("trade_date", "depth"))).getField("depth").alias("pattern"))
        .where(F.size("pattern") == RUN)
        .groupBy(F.pmod(F.xxhash64("market"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("market", "pattern")).alias("patterns"))
    )
    day = F.array_sort(F.collect_list(F.struct("trade_date", "close", "depth")))
    histories = days.groupBy(F.col("market").alias("match_market")).agg(day.alias("days"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    histories = histories.where(F.size("days") >= HIGH_DATES - 1 + RUN + AFTER).select(
        "match_market", *(F.col("days").getField(c).alias(c) for c in ("trade_date", "close", "depth")), every_block
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        row, found = rows.iloc[0], []
        dates, close = row.trade_date, np.asarray(row.close)
        depths = np.asarray(row.depth, dtype=float)[HIGH_DATES - 1 : len(close) - AFTER]
        runs = np.lib.stride_tricks.sliding_window_view(depths, RUN)
        means = _means(runs)
        for p in row.patterns:
            for place, distance in nearest_runs(runs, means, np.asarray(p["pattern"], dtype=float)):
                start = place + HIGH_DATES - 1
                end = start + RUN - 1
                found.append((p["market"], row.match_market, dates[start], dates[end], distance, close[end + AFTER] / close[end] - 1.0))
        return pd.DataFrame(found, columns=["market", "match_market", "start_date", "end_date", "distance", "ret_after"])

    schema = "market string, match_market string, start_date date, end_date date, distance double, ret_after double"
    # One history and block at a time in memory.
    matches = histories.join(patterns, "block").groupBy("match_market", "block").applyInPandas(search, schema)
    nearest = Window.partitionBy("market").orderBy("distance", "match_market", "start_date")
    return (
        matches.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= MATCHES)
        .select("market", "rank", "match_market", "start_date", "end_date", "distance", "ret_after")
    )


def similar_past_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """When any index last stood below its high in the same way as each does now, and what came next."""
    t = load_raw(spark, data_dir)
    blocks = 1 + t.markets.count() // PATTERNS_PER_BLOCK
    return similar_declines(B.index_series(t.index_bars, t.markets), blocks)

"""Per-series window operators: fill, returns, trailing high, running product.

A series is identified by ``keys`` and ordered by ``trade_date``. Every window
is partitioned by its series key, so Spark hash-partitions once on that key and
sorts each partition by date; nothing runs as an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ORDER = "trade_date"


def ordered(keys: Sequence[str], order: str = ORDER) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def running(keys: Sequence[str], order: str = ORDER) -> WindowSpec:
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def filled_close(close: str, keys: Sequence[str], order: str = ORDER) -> Column:
    """Latest non-missing close up to and including this row; NULL before the first."""
    return F.last(close, ignorenulls=True).over(running(keys, order))


def forward_fill(df: DataFrame, keys: Sequence[str], close: str = "close", out: str = "filled") -> DataFrame:
    """Carry each series' last known close over gaps; leading gaps stay NULL."""
    return df.withColumn(out, filled_close(close, keys))


def simple_return(filled: str, keys: Sequence[str], order: str = ORDER) -> Column:
    """filled / previous filled - 1; 0 on the first row or when either is NULL.

    A gap followed by a close catches up in one step: NULL, 100, NULL, 110 gives
    0, 0, 0, 0.1.
    """
    prev = F.lag(filled).over(ordered(keys, order))
    return F.coalesce(F.try_divide(F.col(filled), prev) - F.lit(1.0), F.lit(0.0))


def simple_returns(df: DataFrame, keys: Sequence[str], close: str = "close", out: str = "ret") -> DataFrame:
    """Add ``out``: the one-row simple return of each series along its own rows."""
    return (
        df.withColumn("_filled", filled_close(close, keys))
        .withColumn(out, simple_return("_filled", keys))
        .drop("_filled")
    )


def rolling_high(close: str, keys: Sequence[str], n: int, order: str = ORDER) -> Column:
    """Highest close of this row and the n - 1 before it.

    NULL unless all n rows exist and carry a close: a bare windowed ``max``
    would also answer on partial frames during the warm-up.
    """
    frame = ordered(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(close).over(frame) == F.lit(n), F.max(close).over(frame))


def running_product(factor: Column, keys: Sequence[str], order: str = ORDER) -> Column:
    """Product of ``factor`` over the series up to and including this row.

    Zero and negative factors multiply as they are (exp(sum(log)) would skip them).
    """
    return F.product(factor).over(running(keys, order))
